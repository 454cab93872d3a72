"""Document quality from the text itself and from the company it keeps.

A logistic model turns the form of a text (symbols, capitals, repetition, word lengths) into
evidence. Sites, and sections within them, get a posterior quality: the mean over their documents,
shrunk towards the site's or the whole corpus's the fewer documents they have. How strongly is
estimated from how much the groups differ (empirical Bayes). A document's quality is its own
evidence with its section's posterior as the prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from tenderlake.llm.tables import stored
from tenderlake.llm.words import slices, split_words

#: At most so many labelled documents, chosen by hash, train the evidence model.
TRAINED_ON = 20_000
#: Beyond these log-odds, evidence and priors don't count for more.
SURE = 12.0
FEATURES = ("symbols", "capitals", "digits", "bars", "repeats", "variety", "word_length", "length", "long_words")
LETTERS_LOW, LETTERS_HIGH = (97, 122), (65, 90)


def _features(column: pa.Array) -> np.ndarray:
    """One row per text; all are shares but for the logarithms of lengths."""
    words = split_words(column)
    at = words.texts

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[of[1:]] - sums[of[:-1]]) / np.maximum(np.diff(of), 1)

    data = words.data
    between = lambda low, high: (data >= low) & (data <= high)
    letter = between(*LETTERS_LOW) | between(*LETTERS_HIGH) | (data >= 128)
    symbol = (data > 32) & ~letter & ~between(48, 57) & ~np.isin(data, np.frombuffer(b".,;:'\"-?()", np.uint8))
    length = words.ends - words.starts
    same = np.zeros(len(length), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    owner = np.repeat(np.arange(len(column)), np.diff(words.offsets))
    order = np.lexsort((words.hashes, owner))
    fresh = np.ones(len(length), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[1:] != owner[:-1])
    count = np.diff(words.offsets)
    sums = np.concatenate([[0], np.cumsum(length)])
    mean = (sums[words.offsets[1:]] - sums[words.offsets[:-1]]) / np.maximum(count, 1)
    columns = [share(symbol, at), share(between(*LETTERS_HIGH), at), share(between(48, 57), at), share(data == 124, at)]
    columns += [share(same, words.offsets), share(fresh, words.offsets), np.log1p(mean), np.log1p(count), share(length > 12, words.offsets)]
    return np.stack(columns, axis=1)


def measured(docs: DataFrame, site: str, section: str) -> DataFrame:
    """``document`` (the whole row), ``doc_id``, ``site``, ``section`` and ``features``."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _features(part.column(4))
                offsets = np.arange(len(part) + 1, dtype=np.int32) * len(FEATURES)
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))], [*part.schema.names[:4], "features"])

    return rows.mapInArrow(measure, rows.drop("text").withColumn("features", F.lit(None).cast("array<double>")).schema)


def _bounded(x: Column) -> Column:
    return F.greatest(F.lit(-SURE), F.least(F.lit(SURE), x))


def _log_odds(p: Column) -> Column:
    return _bounded(F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9))))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _evidence(forms: DataFrame, labels: DataFrame) -> Column:
    """Log-odds of good quality given the features, as a column expression."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINED_ON)
    sample = forms.join(known, "doc_id").select("doc_id", F.col("quality").cast("double").alias("label"), array_to_vector("features").alias("features"))
    sample = stored(sample.repartition(1).sortWithinPartitions("doc_id"), "labelled")
    good, rows = sample.agg(F.sum("label"), F.count("*")).first()
    if not rows or good in (0, rows):  # one kind of label says nothing about form
        return F.lit(float(np.clip(np.log(((good or 0) + 1) / (rows - (good or 0) + 1)), -SURE, SURE)))
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(sample)
    terms = [F.get("features", F.lit(i)) * float(w) for i, w in enumerate(model.coefficients)]
    return _bounded(sum(terms, F.lit(float(model.intercept))))


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``posterior`` to groups with ``n`` documents and ``total`` quality.

    The prior counts as many documents as fit the spread of the groups' means around it.
    """
    mean = F.col("total") / F.col("n")
    spread = F.sum(F.col("n") * F.pow(mean - prior, 2)) / F.sum("n")
    chance = F.sum(prior * (1 - prior)) / F.sum("n")  # what the groups' sizes alone would make of it
    p = F.sum(F.col("n") * prior * (1 - prior)) / F.sum("n")
    strength = groups.agg(F.least(F.lit(1e4), F.greatest(F.lit(1.0), p / F.greatest(spread - chance, F.lit(1e-9)) - 1)).alias("strength"))
    return groups.crossJoin(F.broadcast(strength)).withColumn("posterior", (F.col("total") + F.col("strength") * prior) / (F.col("n") + F.col("strength"))).drop("strength")


def section_posteriors(scored: DataFrame) -> DataFrame:
    """``site``, ``section``, ``site_quality``, ``section_quality`` and ``corpus_quality``.

    ``scored`` has ``site``, ``section`` and ``chance``, each document's own quality.
    """
    sections = stored(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("chance").alias("total")), "sections")
    corpus = sections.agg((F.sum("total") / F.sum("n")).alias("corpus_quality"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).crossJoin(F.broadcast(corpus))
    sites = _shrunk(sites, F.col("corpus_quality")).select(F.col("site").alias("of"), F.col("posterior").alias("site_quality"), "corpus_quality")
    inside = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    return stored(_shrunk(inside, F.col("site_quality")).withColumnRenamed("posterior", "section_quality").drop("n", "total"), "posteriors")


def judge_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", least: float = 0.5, whole: bool = False) -> DataFrame:
    """Judge every document: ``doc_id``, ``site``, ``section``, ``evidence`` (log-odds from its own
    text), ``site_quality``, ``section_quality``, ``quality`` (0 to 1) and ``keep``.

    ``docs`` needs ``doc_id``, ``text`` and the two columns named; null sites and sections are
    groups of their own. ``labels`` (``doc_id``, ``quality`` 0 or 1) train the evidence; without both
    kinds all texts count alike. Null and empty texts are judged by the form of an empty text;
    repeated rows each by itself. With ``whole``, each row also has ``document``, the input row,
    at the price of reading the texts twice.
    """
    forms = measured(docs, site, section)
    small = stored(forms.drop("document"), "forms")
    evidence = _evidence(small, labels)
    groups = section_posteriors(small.withColumn("chance", _chance(evidence)))
    names = groups.select(F.col("site").alias("of"), F.col("section").alias("part"), "site_quality", "section_quality", "corpus_quality")
    rows = (forms if whole else small).withColumn("evidence", evidence)
    joined = rows.join(names, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")))
    quality = _chance(F.col("evidence") + _log_odds(F.col("section_quality")) - _log_odds(F.col("corpus_quality")))
    judged = joined.withColumn("quality", quality).withColumn("keep", F.col("quality") >= least)
    return judged.select(*["document"] * whole, "doc_id", "site", "section", "evidence", "site_quality", "section_quality", "quality", "keep")
