"""The documents that rank highest for each of many queries, found in one pass over the documents.

The search runs in reverse: the queries are indexed, not the documents. Every task holds the
inverted index of the queries' terms, streams the term counts of its documents through it and
keeps the best documents of each query in a small heap. The heaps of all tasks are merged at
the end. More queries than one index may hold are searched in blocks, one pass each.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.llm.tables import id_and_text, running_totals, stored

# Letters, digits and everything beyond ASCII make up terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Parameters of the BM25 weighting, in thousandths and hundredths: k1 = 0.8, b = 0.75.
LENGTH_SHARE = 75
SATURATION = 8

MOST_POSTINGS = 500_000  # (query, term) pairs in one index
CELLS = 200_000  # scores held at once: documents times queries


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, term, times) of every query; rows with one id are one query."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                counts = Counter(terms(text.as_py()))
                columns = [pa.array([query.as_py()] * len(counts), pa.int64()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["query", "term", "times"])

    found = id_and_text(queries, id_col, text_col).mapInArrow(counted, "query long, term binary, times long")
    return found.groupBy("query", "term").agg(F.sum("times").alias("times"))


def counts_of(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: how many terms it has (``size``), and how often it holds those of the vocabulary, by number."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, offsets, found, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py())
                counts = Counter(filter(None, map(numbers.get, words)))
                sizes.append(len(words))
                found += counts.keys()
                times += counts.values()
                offsets.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())) for values in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    return docs.mapInArrow(counted, "doc_id long, size long, terms array<int>, times array<int>")


class QueryIndex:
    """Inverted index of queries: for each term number, the queries that hold it and their weights."""

    def __init__(self, postings: list[tuple[int, int, int]], weights: dict[int, int]):
        """``postings``: (term number, query, times) by term number; ``weights``: of each term in the corpus."""
        self.queries, places = np.unique([query for _, query, _ in postings], return_inverse=True)
        self.places = places
        numbers = np.array([term for term, _, _ in postings])
        self.weights = np.array([weights.get(term, 0) * times for term, _, times in postings], dtype=np.int64)
        self.begins = np.searchsorted(numbers, np.arange(numbers[-1] + 2))

    def scores(self, rows: np.ndarray, found: np.ndarray, parts: np.ndarray, documents: int) -> np.ndarray:
        """Scores (documents x queries); document ``rows[i]`` holds the term ``found[i]``, which counts ``parts[i]``."""
        begins = self.begins[found]
        sizes = self.begins[found + 1] - begins
        which = np.repeat(np.arange(len(found)), sizes)
        at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[which]
        scores = np.zeros(documents * len(self.queries), dtype=np.int64)
        np.add.at(scores, rows[which] * len(self.queries) + self.places[at], self.weights[at] * parts[which])
        return scores.reshape(documents, len(self.queries))


def best_of_tasks(counts: DataFrame, index: QueryIndex, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query within each task: (query, doc_id, score)."""
    shared = counts.sparkSession.sparkContext.broadcast(index)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.queries]
        lowest = np.ones(len(heaps), dtype=np.int64)  # a lower score can't enter the heap
        step = max(1, CELLS // len(heaps))
        for batch in batches:
            for part in (batch.slice(a, step) for a in range(0, batch.num_rows, step)):
                ids, sizes = (part.column(name).to_numpy() for name in ("doc_id", "size"))
                found, times = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                rows = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                norms = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * n_docs) // n_terms
                parts = (1_000_000_000 * times) // (1000 * times + SATURATION * norms[rows])
                scores = index.scores(rows, found, parts, len(ids))
                bar = lowest if len(ids) <= k else np.maximum(lowest, np.partition(scores, -k, axis=0)[-k])
                for row, place in zip(*np.nonzero(scores >= bar)):
                    entry, heap = (int(scores[row, place]), -int(ids[row])), heaps[place]
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                        lowest[place] = heap[0][0]
        kept = [(int(query), -doc, score) for query, heap in zip(index.queries, heaps) for score, doc in heap]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept)], ["query", "doc_id", "score"])

    return counts.mapInArrow(best, "query long, doc_id long, score long")


def search_block(docs: DataFrame, block: DataFrame, k: int) -> DataFrame:
    """Search the queries of one ``block`` of (query, term, times), small enough for one index."""
    rows = block.collect()
    # Numbers start at 1, so that a term that no query holds (None) and 0 are both left out.
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(row.term) for row in rows}), 1)}
    counts = stored(counts_of(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in frequency}
    postings = sorted((vocabulary[bytes(row.term)], row["query"], row.times) for row in rows)
    return best_of_tasks(counts, QueryIndex(postings, weights), n_docs, n_terms, k)


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    most_postings: int = MOST_POSTINGS,
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: query, rank (from 1), doc_id and score.

    Scores are BM25 in whole numbers: rare terms weigh more, further occurrences in a
    document ever less, and long documents are marked down. Only scores above 0 count; of
    equal scores the smaller doc_id goes first, and repeated documents are ranked each.
    Rows of ``queries`` with one id are one query with the terms of them all. Null and empty
    texts match nothing, and rows without an id are left out. One index holds at most
    ``most_postings`` pairs of query and term, beyond those of its last query.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)
    asked = stored(query_terms(queries, query_id_col, query_text_col), "query-terms")
    sizes = stored(asked.groupBy("query").agg(F.count(F.lit(1)).alias("n")), "query-sizes")
    blocks = running_totals(sizes, "query", {"before": "n"}).select("query", F.expr(f"before div {most_postings}").alias("block"))
    asked = stored(asked.join(blocks, "query"), "query-blocks")
    numbers = sorted(row.block for row in asked.select("block").distinct().collect())
    found = [search_block(docs, asked.where(F.col("block") == number), k) for number in numbers]
    best = reduce(DataFrame.union, found, spark.createDataFrame([], "query long, doc_id long, score long"))
    # Each task sends at most k rows for a query.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")
