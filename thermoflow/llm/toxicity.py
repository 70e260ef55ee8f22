"""Toxic passages: stretches of text that toxic documents would rather write.

Every word has a score: the logarithm of how much more often toxic texts use it
than clean ones, with a Dirichlet prior that pulls rare words towards equal use.
The score is a cautious one, some standard errors below the estimate. Endings
vary, so the beginnings of a word count as words too. Only clearly
toxic words keep their score; all others share one, slightly below 0.
One linear scan finds every passage that can't be extended or cut to gain score.

Scores that are log-likelihood ratios have a known extreme-value law: a clean
text of n words reaches a best passage of S or more about n * exp(-S) times. A
text's score is the chance that a clean text of its length stays below.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.held import held
from thermoflow.llm.pieces import Memo
from thermoflow.llm.simhash import near_duplicates
from thermoflow.session import scratch_path, write_stage

#: Different labelled texts that the word scores are fitted on, at most.
MAX_TRAINING_TEXTS = 20_000
#: Words that keep a score of their own, at most: those most clearly toxic.
MAX_WORDS = 50_000
PREFIX_LENGTHS = (4, 5, 6, 7)
#: Weight of the prior against the sample, and standard errors to stay below an estimate:
#: the one-sided 95 % bound of a normal distribution.
PRIOR, CLEAR = 0.01, 1.645
#: Words below this are no sign of toxicity; every word without a score counts as OTHER.
LEAST_SCORE, OTHER = 1.0, -0.01
WORD = re.compile(r"[^\W_]+")
RESULT = "score double, passages array<struct<start: int, end: int, score: double>>"


def fit_word_scores(labelled: DataFrame, texts: DataFrame | None = None, max_texts: int = MAX_TRAINING_TEXTS, max_words: int = MAX_WORDS) -> dict[str, float]:
    """Word scores from texts and their labels: columns doc_id, text, toxic (0 or 1).

    The texts can also come apart, as ``texts`` with doc_id and text. Then only
    those that the scores are fitted on leave their place.

    At most ``max_texts`` different texts are used, chosen by a hash of their ids, and
    the ``max_words`` words with the highest scores are returned.

    Beginnings of words are kept with a final ``*``. Rows with a null in text or
    toxic are left out. Of near-duplicates with the same label, each word counts once.
    If the labels hold no toxic or no clean text, nothing counts as toxic.
    """
    label, digest = F.col("toxic").cast("int").alias("toxic"), F.sha2("text", 256)
    if texts is None:
        texts, usable = labelled.select("doc_id", "text"), labelled.where("text is not null").select("doc_id", "toxic", digest.alias("digest"))
    else:
        usable = texts.where("text is not null").select("doc_id", digest.alias("digest")).join(labelled.select("doc_id", "toxic"), "doc_id")
    different = usable.where("toxic in (0, 1)").groupBy("digest", label).agg(F.min("doc_id").alias("doc_id"))
    chosen = different.orderBy(F.xxhash64("doc_id"), "doc_id", "digest", "toxic").limit(max_texts)
    sample = texts.join(F.broadcast(chosen), "doc_id").where(digest == F.col("digest")).dropDuplicates(["digest", "toxic"])
    sample = sample.select(F.xxhash64("digest").alias("doc_id"), "text", "toxic")
    sample = write_stage(sample, scratch_path(sample.sparkSession, "labelled"))
    # Edited copies of one toxic text would make all its words look toxic: each word counts once for all of them.
    groups = near_duplicates(sample.dropDuplicates(["doc_id"])).select("doc_id", "component_id")
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    words = sample.join(groups, "doc_id").select("component_id", "toxic", word).where("word != ''").distinct().groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    totals = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}
    n_toxic, n_clean = float(totals.toxic), float(totals.clean)
    forms = F.array("word", *(F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIX_LENGTHS))
    prior = PRIOR * (F.col("toxic") + F.col("clean"))
    in_toxic = (F.col("toxic") + prior) / (n_toxic + PRIOR * (n_toxic + n_clean))
    in_clean = (F.col("clean") + prior) / (n_clean + PRIOR * (n_toxic + n_clean))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    clear = (
        words.select(F.explode(forms).alias("word"), "toxic", "clean")
        .where("word is not null")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("word", "toxic", "clean", (F.log(in_toxic / in_clean) - CLEAR * error).alias("score"))
        .where(F.col("score") > LEAST_SCORE)
        .orderBy(F.desc("score"), "word")
        .limit(max_words)
        .collect()
    )
    return {r.word: r.score for r in clear}


def best_passages(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs: first and last place, and their sum.

    Each run found so far is kept with the total before and after it, and with the
    number of the nearest earlier run that starts lower. A new one is joined to the
    nearest that starts lower than it does, if that gains. The kept numbers lead there
    without a look at the runs between, so the work grows with the length only.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low = i, before
        j = len(runs) - 1
        while j >= 0:
            if runs[j][2] >= low:
                j = runs[j][4]
            elif runs[j][3] >= total:
                break
            else:
                first, _, low, _, lower = runs[j]
                del runs[j:]
                j = lower
        runs.append((first, i, low, total, j))
    return [(a, b, after - low) for a, b, low, after, _ in runs]


class ToxicityScorer:
    def __init__(self, words: dict[str, float]):
        self.known = Memo(lambda w: max([words.get(w, 0.0), *(words.get(w[:n] + "*", 0.0) for n in PREFIX_LENGTHS if len(w) >= n)]), 200_000)

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score, and its significant passages in code points."""
        words = list(map(self.known.__getitem__, WORD.findall(text.lower())))
        hits = [i for i, s in enumerate(words) if s]
        if not hits:
            return 0.0, []
        steps = [words[hits[0]]]  # between two toxic words, the others count together
        for a, b in zip(hits, hits[1:]):
            steps += [(b - a - 1) * OTHER, words[b]]
        chance = math.log(len(words))
        found = [(hits[a // 2], hits[b // 2], s - chance) for a, b, s in best_passages(steps)]
        clear = [f for f in found if f[2] > 0]
        evidence = sum(s for *_, s in clear) if clear else max(s for *_, s in found)
        places = [m.span() for m in WORD.finditer(text)] if clear else []
        same = len(places) == len(words)  # lower case can, rarely, change how a text splits
        spans = [(places[a][0], places[b][1], s) if same else (0, len(text), s) for a, b, s in clear]
        return math.exp(-math.exp(min(-evidence, 700.0))), spans


def toxicity(text: Column, word_scores: dict[str, float]) -> Column:
    """A struct of ``score`` (0 to 1) and the significant ``passages``.

    Texts without a toxic word, null and empty ones included, score 0.
    """
    @F.arrow_udf(RESULT)
    def score_toxicity(texts: pa.Array) -> pa.Array:
        found = [held(ToxicityScorer, word_scores).score(t.as_py() or "") for t in texts]
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        passages = [[dict(zip(("start", "end", "score"), p)) for p in spans] for _, spans in found]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array(passages, pa.list_(passage))], ["score", "passages"]
        )

    return score_toxicity(text)
