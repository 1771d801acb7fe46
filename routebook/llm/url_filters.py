"""URL filtering with allow and block rules, without joining pages to rules.

Each rule is encoded as a single key: its host followed by its path. Each URL generates a lookup
key for every rule that could match it, and the keys of all URLs form the universe of a
``bloom_cascade`` over the rules. Tasks can then test membership exactly with a few bits per rule,
so pages are never shuffled and skew, such as one host with a third of the pages, costs nothing
extra. A blocklist of domains, pages and words is applied in the same way, with a lookup key for
every entry that could match the URL.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    substring_index,
    translate,
)

from routebook.functions.expressions import aliased_columns
from routebook.llm.bloom_cascade import build_cascade
from routebook.llm.frames import add_columns, pack_rows, unpack_rows
from routebook.llm.words import owners
from routebook.workspace import ScratchFolder, materialize, scratch

ALLOW, BLOCK = "allow", "block"
DOMAIN, PAGE, WORD = "domain", "page", "word"

# The cascades for this many rules stay under 32 MB, even with a universe of 10**15 keys.
RULES_PER_PASS = 4_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_SCHEMA = (
    "struct<length: int, host_length: int, rule: string, blocks: boolean>"
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
    blocklist: DataFrame | None = None,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and its ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains (ASCII case-insensitive) if its path is a prefix of the URL's path.
    The longest rule wins; ties go to the longer host, then to block over allow. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A null rule path matches any path.
    Rules with no host or an unknown verdict are ignored.

    A ``blocklist`` blocks pages that match no rule. Each entry has a ``value`` and a ``kind``:
    ``domain`` matches a domain and its subdomains, ``page`` an exact host and path, and ``word``
    a maximal run of letters in the host. Entries that are null, empty or of another kind are
    ignored. Passing a blocklist adds ``listed``, the lexicographically first ``kind:value`` that
    matches the page, whether or not a rule determines the verdict.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs may
    be of any length. Every row is returned, including duplicates, so empty input gives empty
    output. The new columns replace any existing columns of the same names.

    ``pages`` is scanned more than once and must yield the same URLs each time. If there are more
    than ``rules_per_pass`` rules or entries, they are applied in multiple passes, which limits
    the data sent to each task without affecting the result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, n), lit(""))
        for n in (1, 2)
    )
    addresses = pack_rows(pages, host=_ascii_lower(host), path=path)
    rows = addresses.select(
        "*",
        *aliased_columns(
            best=f"cast(NULL AS {_RULE_MATCH_SCHEMA})", listed="string(NULL)"
        ),
    )
    steps = [(_apply_rules, _build_rule_keys(rules))]
    output_cols = ["host", "path", "rule", "verdict"]
    if blocklist is not None:
        steps.append((_apply_blocklist, _build_blocklist_keys(blocklist)))
        output_cols.append("listed")
    with scratch(pages.sparkSession) as folder:
        for apply_step, keys_df in steps:
            for pass_index, pass_keys_df in enumerate(
                _split_into_passes(folder.save(keys_df), rules_per_pass)
            ):
                rows = apply_step(
                    materialize(rows) if pass_index else rows,
                    addresses,
                    pass_keys_df,
                    folder,
                )
    verdict_expr = f"""CASE WHEN best.blocks THEN '{BLOCK}'
                       WHEN NOT best.blocks THEN '{ALLOW}'
                       WHEN listed IS NOT NULL THEN '{BLOCK}'
                       ELSE '{default}' END"""
    classified_df = rows.select(
        "*", *aliased_columns(rule="best.rule", verdict=verdict_expr)
    )
    return unpack_rows(classified_df, *output_cols)


def _split_into_passes(listed: DataFrame, keys_per_pass: int) -> list[DataFrame]:
    num_passes = -(-listed.count() // keys_per_pass)
    return [
        listed.filter(f"pmod(xxhash64(key), {num_passes}) = {i}")
        for i in range(num_passes)
    ]


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each distinct valid rule ``key`` with its label count, path length and ``blocks`` flag."""
    return (
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .select(
            _ascii_lower("host").alias("host"),
            *aliased_columns(path="coalesce(path, '')"),
            "verdict",
        )
        .filter("host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .groupBy(
            *aliased_columns(
                key="host || path", labels="size(split(host, '[.]'))", depth="len(path)"
            )
        )
        .agg(*aliased_columns(blocks=f"any(verdict = '{BLOCK}')"))
    )


def _build_blocklist_keys(blocklist: DataFrame) -> DataFrame:
    """Return each distinct entry as a ``key``, with the number of ``labels`` for domain entries."""
    host = _ascii_lower(substring_index("value", "/", 1))
    path = regexp_extract("value", "(?s)/.*", 0)
    return (
        blocklist.filter(col("kind").isin(DOMAIN, PAGE, WORD) & (col("value") != ""))
        .select(
            concat("kind", lit(":"), host, path).alias("key"),
            *aliased_columns(
                labels=f"if(kind = '{DOMAIN}', size(split(value, '[.]')), NULL)"
            ),
        )
        .distinct()
    )


def _distinct_lengths_sql(listed: DataFrame, column: str) -> str:
    """Return a SQL array literal of the distinct lengths in ``column``.

    Strings totalling ``n`` characters have fewer than ``sqrt(2 * n)`` distinct lengths, which
    bounds the list collected to the driver.
    """
    (lengths,) = listed.select(collect_set(column)).first()
    return f"cast(array({', '.join(map(str, lengths))}) AS array<int>)"


def _host_suffixes_sql(listed: DataFrame) -> str:
    """Return SQL for the suffixes of ``host`` whose label count occurs in ``listed``."""
    label_counts = _distinct_lengths_sql(listed, "labels")
    return f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"


def _url_lookup_keys(listed: DataFrame) -> Column:
    """Return a URL's lookup keys, limited to the label counts and path lengths used by the rules."""
    host_suffixes = _host_suffixes_sql(listed)
    path_lengths = _distinct_lengths_sql(listed, "depth")
    path_prefixes = (
        f"transform(filter({path_lengths}, n -> n <= len(path)), n -> left(path, n))"
    )
    return expr(
        f"flatten(transform({host_suffixes}, ending -> transform({path_prefixes}, p -> ending || p)))"
    )


def _apply_rules(
    rows: DataFrame, addresses: DataFrame, listed: DataFrame, folder: ScratchFolder
) -> DataFrame:
    """Update each row's ``best`` match with the ``listed`` rules. ``addresses`` must include its URL."""
    lookup_keys = _url_lookup_keys(listed)
    rule_keys_df = listed.select("key")
    rule_cascade = build_cascade(
        rule_keys_df, addresses.select(explode(lookup_keys).alias("key")), folder
    )
    block_cascade = build_cascade(
        listed.filter("blocks").select("key"), rule_keys_df, folder
    )

    def find_longest_match(candidates: pa.Array) -> list[list]:
        row_indices = owners(pc.list_value_length(candidates).to_numpy())
        flat_keys = candidates.flatten()
        hits = np.flatnonzero(rule_cascade.lists(flat_keys))
        hit_keys = flat_keys.take(hits)
        best_matches = [None] * len(candidates)
        for row, key, blocks in zip(
            row_indices[hits],
            hit_keys.to_pylist(),
            block_cascade.lists(hit_keys).tolist(),
        ):
            rule_match = len(key), len(key.partition("/")[0]), key, blocks
            best_matches[row] = max(rule_match, best_matches[row] or rule_match)
        return [best_matches]

    matched_df = add_columns(
        rows.withColumn("keys", lookup_keys),
        ["keys"],
        find_longest_match,
        f"fit {_RULE_MATCH_SCHEMA}",
    )
    return matched_df.withColumn("best", greatest("best", "fit")).select(*rows.columns)


def _apply_blocklist(
    rows: DataFrame, addresses: DataFrame, entries: DataFrame, folder: ScratchFolder
) -> DataFrame:
    """Set each row's ``listed`` to the minimum of its current value and its matching ``entries``."""
    host_words = r"array_distinct(regexp_extract_all(host, r'\p{L}+', 0))"
    keys_expr = f"""concat(transform({_host_suffixes_sql(entries)}, ending -> '{DOMAIN}:' || ending),
                       array('{PAGE}:' || host || path),
                       transform({host_words}, word -> '{WORD}:' || word))"""
    keyed_df = rows.withColumn("keys", expr(keys_expr))
    universe_df = addresses.select(*aliased_columns(key=f"explode({keys_expr})"))
    cascade = build_cascade(entries.select("key"), universe_df, folder)

    def find_blocklist_hits(candidates: pa.Array) -> list[pa.Array]:
        flat_keys = candidates.flatten()
        row_ends = np.cumsum(pc.list_value_length(candidates).to_numpy())
        hits = np.flatnonzero(cascade.lists(flat_keys))
        offsets = pa.array(np.searchsorted(hits, np.append(0, row_ends)), pa.int32())
        return [pa.ListArray.from_arrays(offsets, flat_keys.take(hits))]

    matched_df = add_columns(
        keyed_df, ["keys"], find_blocklist_hits, "hits array<string>"
    )
    return matched_df.withColumn("listed", least("listed", array_min("hits"))).select(
        *rows.columns
    )
