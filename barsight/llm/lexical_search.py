"""Rank all documents for each of a set of queries by weighted terms, as products of dense blocks.

The queries' terms make a compact vocabulary.  Documents become tiles of a dense
matrix (impact of each term in each document), queries another one (weight of each
term), and one matrix product scores a whole tile of documents for all queries.
All entries are whole numbers.  The vocabulary is cut into tiles so narrow that no
partial sum reaches 2**53, up to which float64 is exact; the tiles' sums are added
as 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barsight.llm.text_arrays import utf8
from barsight.sources.catalog import stage_table

#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
#: At most so many terms, documents and queries are in a tile of the dense matrices.
TERMS, DOCUMENTS, QUERIES = 4096, 512, 256
#: Partial results of a query are put in order in so many groups first.
GROUPS = 64
#: Every impact is smaller than the first; whole numbers below the second are exact in float64.
_IMPACT, _EXACT = 10**6, 2**53
_NO_ID = np.iinfo(np.int64).min

#: A-Z in lower case; 0-9, a-z and all beyond ASCII stay; the rest parts terms.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", query_id: str = "item_id", query_text: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """For each query its ``k`` best documents: the query's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of anything beyond ASCII, with
    A-Z in lower case.  A term's weight falls with the number of documents that have
    it; its impact on a document grows with how often it occurs there and falls with
    the document's length (a BM25 in whole numbers: ``term_weight``, ``impacts``).
    Scores are exact.  Equal ones are in the order of the documents' ids, which are
    integers, null first; only documents with a score above zero are listed.

    Null and empty texts have no terms, on either side.  Rows of ``queries`` that
    share an id are one query with the terms of all, a null id included.  A repeated
    document counts and is listed as often as it occurs.  With an empty table on
    either side the result is empty.  Other columns play no part.

    Documents are read once for every ``query_bytes`` of query text.  Each time they
    are cut down to the terms that the queries have, and that small table is what
    the counts and the scores come from.
    """
    asked = queries.select(F.col(query_id).alias("query"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / query_bytes))
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    found = None
    for i in range(passes):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i)
        best = _searched(rows, block, k)
        found = best if found is None else found.union(best)
    return found.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id_column), "score")


def _searched(rows: DataFrame, block: DataFrame, k: int) -> DataFrame:
    """One block of queries, about ``QUERY_BYTES`` of text, against all documents."""
    terms: dict[object, set[bytes]] = {}
    for query, text in block.collect():
        terms.setdefault(query, set()).update(_terms(text))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*terms.values())))}

    counted = stage_table(rows.mapInArrow(_counter(numbers), "doc long, n_terms long, terms array<int>, times array<long>"), "query-terms")
    n_docs, length = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(n, n_docs)

    tiles = _query_tiles([np.array(sorted(numbers[term] for term in own), np.int64) for own in terms.values()], weights)
    found = counted.where(F.size("terms") > 0).mapInArrow(_ranker(tiles, len(numbers), n_docs, length, k), "place int, doc long, score long")
    named = rows.sparkSession.createDataFrame(list(enumerate(terms)), StructType([StructField("place", IntegerType()), StructField("query", block.schema["query"].dataType)]))
    best = _first(_first(found, k, "place", F.pmod(F.xxhash64("doc"), F.lit(GROUPS))), k, "place")
    return best.join(F.broadcast(named), "place").select("query", "rank", "doc", "score")


def _first(found: DataFrame, k: int, *group) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    return found.select("place", "doc", "score", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def _terms(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


def term_weight(n_having: int, n_docs: int) -> int:
    """The weight of a term that so many of the documents have."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_having + 1)))


def impacts(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document count for, where ``damping`` is 100 in a document of average length."""
    return (1_000_000_000 * times) // (1000 * times + 8 * damping)


def _counter(numbers: dict[bytes, int]):
    """How many terms each text has, and how often those that have a number occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            n_terms, sizes, terms, times = [], [0], [], []
            for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                words = data[a:b].tobytes().translate(_NORMAL).split()
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                n_terms.append(len(words))
                sizes.append(len(found))
                terms += found.keys()
                times += found.values()
            offsets = pa.array(np.cumsum(sizes).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.record_batch([batch.column("doc"), pa.array(n_terms, pa.int64()), *lists], names=["doc", "n_terms", "terms", "times"])

    return run


def _query_tiles(queries: list[np.ndarray], weights: np.ndarray) -> list[tuple[int, int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Tiles of queries: the first, how many, and for each tile of their terms these terms and the places of the weights."""
    width = min(TERMS, (_EXACT - 1) // (_IMPACT * max(1, int(weights.max(initial=0)))))
    tiles = []
    for first in range(0, len(queries), QUERIES):
        own = queries[first : first + QUERIES]
        query, term = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own)
        vocabulary, column = np.unique(term, return_inverse=True)
        parts = [(vocabulary[a : a + width], column[at] - a, query[at]) for a in range(0, len(vocabulary), width) for at in [np.flatnonzero((column >= a) & (column < a + width))]]
        tiles.append((first, len(own), [(terms, weights[terms], row, at) for terms, row, at in parts]))
    return tiles


def _ranker(tiles, n_numbers: int, n_docs: int, length: int, k: int):
    """The best documents of each partition for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 3 + (np.ones(size, np.int64),) for _, size, _ in tiles]
        column = np.full(n_numbers, -1)
        for batch in batches:
            for a in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(a, DOCUMENTS)
                ids = part.column("doc").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                lists = part.column("terms")
                row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
                damping = np.array([10 + 90 * n * n_docs // length for n in part.column("n_terms").to_pylist()], np.int64)
                term, impact = lists.flatten().to_numpy(), impacts(part.column("times").flatten().to_numpy(), damping[row])
                for i, (_, size, vocabulary) in enumerate(tiles):
                    scores = np.zeros((size, len(ids)), np.int64)
                    for terms, weight, at, query in vocabulary:
                        column[terms] = np.arange(len(terms))
                        asked, given = np.zeros((size, len(terms))), np.zeros((len(terms), len(ids)))
                        asked[query, at] = weight[at]
                        here = column[term]
                        given[here[here >= 0], row[here >= 0]] = impact[here >= 0]
                        column[terms] = -1
                        scores += (asked @ given).astype(np.int64)
                    best[i] = _merged(best[i], scores, ids, k)
        for (first, *_), (query, doc, score, _) in zip(tiles, best, strict=True):
            ids = pa.array(doc, mask=doc == _NO_ID)
            yield pa.record_batch([pa.array((query + first).astype(np.int32)), ids, pa.array(score)], names=["place", "doc", "score"])

    return run


def _merged(best, scores: np.ndarray, ids: np.ndarray, k: int):
    """The best so far with those of one more tile; ties with a query's last one stay until their ids are compared."""
    query, doc, score, least = best
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    new, at = np.nonzero(scores >= least[:, None])
    query, doc, score = np.append(query, new), np.append(doc, ids[at]), np.append(score, scores[new, at])
    by = np.lexsort((doc, -score, query))
    query, doc, score = query[by], doc[by], score[by]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    least = np.ones(len(least), np.int64)
    least[query[place == k - 1]] = score[place == k - 1]
    return query[place < k], doc[place < k], score[place < k], least
