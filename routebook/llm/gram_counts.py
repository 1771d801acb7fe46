"""Compute corpus-wide n-gram counts and join them back to every n-gram occurrence.

The count table is too large to broadcast, and one row per token would shuffle many times the
corpus size. Documents are therefore packed into chunks. Each chunk sends its distinct n-grams and
local counts to hash-range shards, as one packed request row per shard. Each shard sums the counts
and responds with only the totals, in request order. A frequent n-gram costs one entry per chunk,
so it does not become a hot key. No n-grams are pruned. If the shard count exceeds the maximum
fan-out, requests are routed through relays, which merge the requests of many senders and
repartition them into finer shards.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from routebook.llm.frames import Batches, map_batches, map_groups, slices
from routebook.llm.token_chunks import Chunk, HashIndex
from routebook.workspace import ScratchFolder

_REQUEST_SCHEMA = "sender long, shard long, size long, counts binary, grams binary"
# Summed over all responses, ``seen`` equals the number of distinct n-grams in the training data.
_RESPONSE_SCHEMA = "sender long, shard long, size long, counts binary, seen long"


@dataclass(frozen=True)
class RoutingConfig:
    """Bytes of text per chunk and maximum rows per sender. Neither affects the counts."""

    chunk_bytes: int = 4 << 20
    max_fan_out: int = 1024


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size of the training data."""

    documents: int
    tokens: int
    vocabulary: int


# Per order, starting at 1: a chunk's n-gram index and the corpus count of each distinct n-gram.
NgramCounts = Iterator[tuple[HashIndex, np.ndarray]]


@dataclass(frozen=True)
class CountedCorpus:
    """Persisted chunks and the responses to their n-gram count requests."""

    chunks: DataFrame
    answers: DataFrame
    order: int
    totals: CorpusTotals

    def map_chunks(
        self, func: Callable[[Chunk, NgramCounts], Sequence], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk and its n-gram counts, and return the resulting columns."""
        max_order = self.order

        def process_chunk(chunk_table: pa.Table, responses: pa.Table) -> Sequence:
            chunk = Chunk.unpacked(chunk_table["payload"][0])
            sorted_responses = responses.sort_by("shard")
            counts = (
                (
                    HashIndex.of(ngrams),
                    _decompress_counts(
                        sorted_responses.filter(pc.field("order") == order)
                    ),
                )
                for order, ngrams in enumerate(chunk.grams(max_order), 1)
            )
            return func(chunk, counts)

        grouped_chunks = self.chunks.select("chunk", "payload").groupBy("chunk")
        return map_groups(
            grouped_chunks.cogroup(self.answers.groupBy("sender")),
            process_chunk,
            schema,
        )


def count_ngrams(
    docs: DataFrame, order: int, routing: RoutingConfig, folder: ScratchFolder
) -> CountedCorpus:
    """Count n-grams up to ``order`` in the ``text`` column, excluding ``held_out`` rows."""

    def build_chunks(batches: Batches) -> Iterator[tuple]:
        for batch in slices(batches, "text", routing.chunk_bytes):
            chunk = Chunk.of(batch)
            train_lengths = chunk.lengths[~chunk.held_out]
            yield [chunk.packed()], [batch.nbytes], [len(train_lengths)], [
                train_lengths.sum()
            ]

    packed_df = map_batches(
        docs, build_chunks, "payload binary, bytes long, documents long, tokens long"
    )
    chunks = folder.save(packed_df.withColumn("chunk", monotonically_increasing_id()))
    sum_exprs = (
        f"coalesce(sum({name}), 0)" for name in ("bytes", "documents", "tokens")
    )
    total_bytes, num_docs, num_tokens = chunks.selectExpr(*sum_exprs).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(total_bytes // (2 * routing.chunk_bytes), parallelism, 2)
    hops = math.ceil(math.log(num_shards, routing.max_fan_out))
    fan_out = math.ceil(num_shards ** (1 / hops))

    # Process one part of one order at a time, so disk usage for requests does not grow with hops.
    response_dfs = [
        folder.settle(
            _route_requests(
                _build_requests(chunks, n, fan_out, hops, part), fan_out, fan_out, hops
            )
        ).withColumn("order", lit(n))
        for n, part in product(range(1, order + 1), range(hops))
    ]
    responses = reduce(DataFrame.union, response_dfs)
    (vocab_size,) = (
        responses.filter("order = 1").selectExpr("coalesce(sum(seen), 0)").first()
    )
    return CountedCorpus(
        chunks, responses, order, CorpusTotals(num_docs, num_tokens, vocab_size)
    )


def _build_requests(
    chunks: DataFrame, order: int, num_shards: int, num_parts: int, part: int
) -> DataFrame:
    """Build count requests for one ``part`` of the shards, without sorting or counting other hashes."""
    start_shard = num_shards * part // num_parts
    end_shard = num_shards * (part + 1) // num_parts

    def generate_requests(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for chunk_id, payload in zip(batch["chunk"].to_pylist(), batch["payload"]):
                chunk = Chunk.unpacked(payload)
                ngrams = chunk.grams(order)[-1]
                train_mask = chunk.trained
                if num_parts > 1:
                    shard_ids = _assign_shards(ngrams, num_shards)
                    indices = np.flatnonzero(
                        (start_shard <= shard_ids) & (shard_ids < end_shard)
                    )
                    ngrams = ngrams[indices]
                    train_mask = train_mask[indices]
                if len(ngrams):
                    yield _split_by_shard(
                        chunk_id, HashIndex.of(ngrams), train_mask, num_shards
                    )

    return map_batches(
        chunks.select("chunk", "payload"), generate_requests, _REQUEST_SCHEMA
    )


def _route_requests(
    requests_df: DataFrame, num_shards: int, fan_out: int, hops: int
) -> DataFrame:
    """Return responses to requests for ``num_shards`` hash ranges, routed via ``hops - 1`` relays."""

    def aggregate_counts(requests: pa.Table) -> tuple:
        index = _merge_requests(requests)
        totals = index.sums(_decompress_counts(requests))
        return _build_responses(
            requests, index.spread(totals), np.count_nonzero(totals)
        )

    def relay_requests(requests: pa.Table) -> tuple:
        return _split_by_shard(
            requests["relay"][0].as_py(),
            _merge_requests(requests),
            _decompress_counts(requests),
            num_shards * fan_out,
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> tuple:
        totals = _decompress_counts(responses.sort_by("shard"))
        return _build_responses(
            requests,
            _merge_requests(requests).spread(totals),
            np.sum(responses["seen"]),
        )

    if hops == 1:
        return map_groups(
            requests_df.groupBy("shard"), aggregate_counts, _RESPONSE_SCHEMA
        )
    relay_id = pmod(xxhash64("sender", lit(hops)), lit(fan_out ** (hops - 1)))
    requests_by_relay = requests_df.withColumn("relay", relay_id).groupBy(
        "shard", "relay"
    )
    responses_df = _route_requests(
        map_groups(requests_by_relay, relay_requests, _REQUEST_SCHEMA),
        num_shards * fan_out,
        fan_out,
        hops - 1,
    )
    responses_by_relay = responses_df.selectExpr(
        "*", f"shard DIV {fan_out} AS wider"
    ).groupBy("wider", "sender")
    return map_groups(
        requests_by_relay.cogroup(responses_by_relay), relay_responses, _RESPONSE_SCHEMA
    )


def _assign_shards(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    return ((ngrams >> 32) * num_shards >> 32).view(np.int64)


def _split_by_shard(
    sender: int, index: HashIndex, counts: np.ndarray, num_shards: int
) -> tuple:
    """Build one request per shard, with ``counts`` summed per distinct n-gram."""
    shard_ids = _assign_shards(index.distinct, num_shards)
    boundaries = np.flatnonzero(np.diff(shard_ids)) + 1
    payloads = [part.tobytes() for part in np.split(index.distinct, boundaries)]
    return (
        [sender] * len(payloads),
        shard_ids[[0, *boundaries]],
        *_compress_counts(index.sums(counts), boundaries),
        payloads,
    )


def _merge_requests(requests: pa.Table) -> HashIndex:
    """Concatenate the n-gram hashes of ``requests`` and index them."""
    return HashIndex.of(
        np.frombuffer(b"".join(requests["grams"].to_pylist()), np.uint64)
    )


def _build_responses(
    requests: pa.Table, counts: np.ndarray, num_distinct: int
) -> tuple:
    senders, shard_ids, sizes = map(
        np.array, requests.select(["sender", "shard", "size"])
    )
    return (
        senders,
        shard_ids,
        *_compress_counts(counts, np.cumsum(sizes)[:-1]),
        [num_distinct] + [0] * (len(requests) - 1),
    )


def _compress_counts(
    counts: np.ndarray, boundaries: np.ndarray
) -> tuple[list[int], list[bytes]]:
    parts = np.split(counts, boundaries)
    return list(map(len, parts)), [
        pa.compress(part, "zstd", asbytes=True) for part in parts
    ]


def _decompress_counts(table: pa.Table) -> np.ndarray:
    parts = zip(table["counts"].to_pylist(), table["size"].to_pylist())
    decompressed = b"".join(
        pa.decompress(data, 8 * size, "zstd") for data, size in parts
    )
    return np.frombuffer(decompressed, np.int64)
