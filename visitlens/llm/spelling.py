"""Group spelling variants by mapping rare words to more frequent words at edit distance 1.

A single edit leaves one half of a word unchanged, so each word is searched twice: once with its
*gap* (the range that may contain the edit) on the left and once on the right. The rest of the word
is the search's *anchor*. The vocabulary is sharded by anchor, with a bidirectional FM-index per
shard. Skewed anchors are lengthened by halving the gap until their words fit in one task.

A search finds substitutions and deletions. Insertions are found as deletions from the longer word.
Tasks emit only a neighbour count and the best neighbour per word, never the individual pairs.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from visitlens.llm.bidirectional_index import VocabularyIndex
from visitlens.llm.corpus import read_corpus_table
from visitlens.operators.joins import join_lookup
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
SHARD_CHARACTERS = 1_000_000

_ANCHORS_PER_SHARD = 16  # Limits each anchor to 1/16 of a shard
_SEARCH_BATCH_SIZE = 16_384
_MATCH_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for every ``pattern`` match in the full text, lowercasing A-Z.

    Null and empty texts produce no rows, duplicate rows each count, and other columns are ignored.
    """
    matches = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    word = col("word")
    lowered = translate("word", ascii_uppercase, ascii_lowercase)
    # translate() is slow, so apply it only to the few words that need it.
    normalized = when(lower(word) == word, word).otherwise(lowered)
    return docs.select("doc_id", matches).withColumn("word", normalized)


def count_words(
    occurrences: DataFrame, *, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return ``(word, n)`` for words that meet ``min_length`` (code points) and ``min_count``."""
    return (
        occurrences.groupBy("word")
        .agg(count_if(F.length("word") >= min_length).alias("n"))
        .filter(col("n") >= max(min_count, 1))
    )


def _with_split_gaps(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per half of its gap, hashing the rest as its ``anchor``."""
    start = col("gap.start")
    end = col("gap.end")
    length = col("length")

    def make_gap(low: Column, high: Column) -> Column:
        return struct(low.alias("start"), high.alias("end"))

    middle = shiftright(start + end, 1)
    anchor = xxhash64(length, "gap", left("word", start), right("word", length - end))
    return (
        postings.withColumn(
            "gap", explode(array(make_gap(start, middle), make_gap(middle, end)))
        )
        .filter(start < end)
        .withColumn("anchor", anchor)
    )


def _build_postings(words: DataFrame, max_characters: int) -> DataFrame:
    """Index each word under the anchor and query ``length`` of every search that can match it.

    Words sharing an anchor total at most ``max_characters``, unless they differ in one position.
    """
    word_length = F.length("word")
    to_split = words.withColumn(
        "length", explode(array(word_length, word_length + 1))
    ).withColumn("gap", struct(lit(0).alias("start"), col("length").alias("end")))
    completed = []
    while True:
        postings = materialize_to_parquet(_with_split_gaps(to_split))
        skewed_anchors = materialize_to_parquet(
            postings.filter(col("gap.end") - col("gap.start") > 1)
            .groupBy("anchor")
            .agg(
                ((count("*") > 1) & (F.sum(word_length) > max_characters)).alias(
                    "is_full"
                )
            )
            .filter("is_full")
        )
        if skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed, postings)
        completed.append(join_lookup(postings, skewed_anchors, "anchor", "left_anti"))
        to_split = join_lookup(postings, skewed_anchors, "anchor", "left_semi")


def _search_shard(postings: pa.Table) -> pa.Table:
    """Search one shard and return each matched word's neighbour count and best neighbour."""
    _, anchor_indices, anchor_counts = np.unique(
        postings["anchor"], return_inverse=True, return_counts=True
    )
    postings = postings.filter(anchor_counts[anchor_indices] > 1)
    words = postings.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    index = VocabularyIndex(words["word"].to_pylist())
    lengths = pc.utf8_length(words["word"]).to_numpy()

    queries = postings.filter(
        pc.equal(pc.utf8_length(postings["word"]), postings["length"])
    )
    queries = queries.append_column(
        "number", pc.index_in(queries["word"], words["word"])
    )
    neighbour_counts = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    for batch in queries.flatten().to_batches(_SEARCH_BATCH_SIZE):
        query_args = (
            batch[column].to_numpy() for column in ("number", "gap.start", "gap.end")
        )
        for pairs in map(np.stack, index.neighbours(*query_args)):
            insertions = pairs[::-1, lengths[pairs[0]] > lengths[pairs[1]]]
            for word_ids, neighbour_ids in (pairs, insertions):
                np.add.at(neighbour_counts, word_ids, 1)
                np.minimum.at(best_ids, word_ids, neighbour_ids)

    matched = np.flatnonzero(neighbour_counts)
    columns = [
        words["word"].take(matched),
        neighbour_counts[matched],
        *words.take(best_ids[matched]).columns,
    ]
    return pa.table(columns, names=["word", "n_near", "best", "best_n"])


def _find_neighbours(words: DataFrame, shard_characters: int) -> DataFrame:
    """Return each matched word's neighbour count, plus its ``best`` neighbour with frequency."""
    postings = _build_postings(words, shard_characters // _ANCHORS_PER_SHARD)
    [total_characters] = postings.agg(F.sum(F.length("word"))).first()
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        num_partitions, math.ceil((total_characters or 0) / shard_characters)
    )
    best = F.min(struct(-col("best_n"), "best"))["best"]
    return (
        postings.withColumn("shard", pmod("anchor", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(_search_shard, _MATCH_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            best.alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the ``root`` at the end of each word's ``form`` chain, using pointer doubling."""
    pointers = forms.withColumns(
        {"root": coalesce("form", "word"), "ended": isnull("form")}
    )
    while not (
        unresolved := (pointers := materialize_to_parquet(pointers)).filter("not ended")
    ).isEmpty():
        next_hops = pointers.select(
            col("word").alias("root"), struct("root", "ended").alias("next")
        )
        updated = join_lookup(unresolved, next_hops, "root").select(
            *forms.columns, "next.*"
        )
        pointers = pointers.filter("ended").unionByName(updated)
    return pointers.drop("ended")


def group_spellings(
    counts: DataFrame, *, min_ratio: float = 2, shard_characters: int = SHARD_CHARACTERS
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for a ``(word, n)`` vocabulary.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's ``form`` is its most frequent neighbour (lexicographically smallest on ties) if that
    neighbour is at least ``min_ratio`` times as frequent, and null otherwise. ``root`` is the last
    word in the ``form`` chain.

    Counts for duplicate words are summed. Null words, empty words and words without a positive
    count are dropped. Words are compared in full regardless of length. Other columns are ignored.
    Empty input returns an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, so that forms cannot lead in a circle"
        )
    meets_min_ratio = col("best_n") >= min_ratio * col("n")
    with scratch_space(counts.sparkSession) as persist:
        words = materialize_to_parquet(
            counts.groupBy("word")
            .agg(F.sum("n").cast("long").alias("n"))
            .filter((col("word") != "") & (col("n") > 0))
        )
        forms = words.join(
            _find_neighbours(words, shard_characters), "word", "left"
        ).select(
            "word",
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(meets_min_ratio, col("best")).alias("form"),
            when(meets_min_ratio, col("best_n")).alias("form_n"),
        )
        return persist(
            _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
        )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is likely a variant of."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_spellings(count_words(extract_words(docs)))
