"""Set deduplication and similarity joins, using one row per member to support sets of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from routebook.functions.expressions import fingerprint, aliased_columns
from routebook.operators.skew import lookup, tiled_join
from routebook.workspace import materialize


@dataclass(frozen=True)
class DistinctSets:
    """Deduplicated sets within a ``scope``, each stored once regardless of its number of owners.

    ``owners`` maps each owner to its ``set_id`` and ``size``. ``members`` has one row per
    ``set_id`` and ``item``, and also includes ``size``.
    """

    scope: Sequence[str]
    item: str
    owners: DataFrame
    members: DataFrame


def deduplicate_sets(
    memberships: DataFrame,
    scope: Sequence[str],
    owner_keys: Sequence[str],
    item_col: str,
) -> DistinctSets:
    """Deduplicate identical sets across owners. ``memberships`` must not contain duplicate rows."""
    memberships = materialize(memberships.select(*scope, *owner_keys, item_col))
    # The set id is repeated on every member row and does not compress, so store it as binary.
    set_aggs = aliased_columns(
        set_id=f"unhex({fingerprint(item_col)})", size="count(*)"
    )
    owners = materialize(memberships.groupBy(*scope, *owner_keys).agg(*set_aggs))
    representatives = (
        owners.dropna(subset=list(owner_keys))
        .groupBy(*scope, "set_id", "size")
        .agg(*aliased_columns(example=f"min(struct({', '.join(owner_keys)}))"))
        .select(*scope, "set_id", "size", "example.*")
    )
    members = lookup(memberships, representatives, [*scope, *owner_keys]).select(
        *scope, "set_id", "size", item_col
    )
    return DistinctSets(scope, item_col, owners, members)


def find_similar_sets(
    sets: DistinctSets, threshold: Fraction, across: str | None = None
) -> DataFrame:
    """Return ordered pairs ``set_a``, ``set_b`` with Jaccard ``similarity`` >= ``threshold``.

    Each set is also paired with itself, and ``shared`` is the size of the intersection. The
    result is exact, but sets are never compared just because they share a frequent item. If
    ``across`` names a boolean column of the owners, pairs of different sets that both occur
    only on the same side of that column are skipped.
    """
    scope = sets.scope
    item_keys = [*sets.scope, sets.item]
    frequencies = sets.members.groupBy(*item_keys).agg(
        *aliased_columns(frequency="count(*)")
    )
    shared_items = lookup(sets.members, frequencies.filter("frequency > 1"), item_keys)
    if across:
        side_sql = f"binary(string(min({across})))"
        side_aggs = aliased_columns(
            camp=f"if(min({across}) = max({across}), {side_sql}, set_id)"
        )
        set_sides = sets.owners.groupBy(*scope, "set_id").agg(*side_aggs)
        shared_items = lookup(shared_items, set_sides, [*scope, "set_id"])
    shared_items = materialize(
        shared_items if across else shared_items.selectExpr("*", "set_id AS camp")
    )

    items_a, items_b = (
        shared_items.selectExpr(*item_keys, f"set_id AS set_{suffix}")
        for suffix in "ab"
    )
    similar_pairs = (
        lookup(
            _candidate_pairs(shared_items, scope, item_keys, threshold),
            items_a,
            [*scope, "set_a"],
        )
        .transform(lookup, items_b, [*item_keys, "set_b"])
        .groupBy(*scope, "set_a", "set_b", "sizes")
        .agg(*aliased_columns(shared="count(*)"))
        .filter(_min_ratio_sql("shared", threshold, "sizes - shared"))
        .selectExpr(
            *scope,
            "stack(2, set_a, set_b, set_b, set_a) AS (set_a, set_b)",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )
    self_pairs = sets.owners.selectExpr(
        *scope, "set_id AS set_a", "set_id AS set_b", "size", "1D"
    )
    return similar_pairs.union(self_pairs.distinct())


def _min_ratio_sql(value: str, ratio: Fraction, total: str) -> str:
    """Build the SQL predicate ``value >= ratio * total`` using integer arithmetic."""
    return f"{ratio.denominator} * ({value}) >= {ratio.numerator} * ({total})"


def _candidate_pairs(
    shared_items: DataFrame,
    scope: Sequence[str],
    item_keys: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters of Xiao et al., WWW 2008.

    Given the rarest item that two sets share, their intersection can only contain items that are
    at least as frequent. ``reach`` counts those items in each set and so bounds the overlap. A
    set only needs to be joined on the items where this bound is still large enough.
    """
    set_keys = [*scope, "set_id"]
    # The window is small: a set has fewer than sqrt(2 * row count) distinct frequencies.
    bound_sql = (
        f"sum(count) OVER (PARTITION BY {', '.join(set_keys)} ORDER BY frequency DESC)"
    )
    overlap_bounds = (
        shared_items.groupBy(*set_keys, "frequency")
        .count()
        .select("*", *aliased_columns(reach=bound_sql))
    )
    ranked_items = lookup(shared_items, overlap_bounds, [*scope, "frequency", "set_id"])
    min_overlap_ratio = threshold / (1 + threshold)

    def select_prefixes(suffix: str, min_ratio: Fraction) -> DataFrame:
        suffixed_cols = (
            f"{column} AS {column}_{suffix}" for column in ("size", "reach", "camp")
        )
        prefixes = ranked_items.filter(_min_ratio_sql("reach", min_ratio, "size"))
        return prefixes.selectExpr(
            *item_keys, "frequency", f"set_id AS set_{suffix}", *suffixed_cols
        )

    smaller_sets = select_prefixes("a", 2 * min_overlap_ratio)
    larger_sets = select_prefixes("b", threshold)
    return (
        tiled_join(
            smaller_sets, larger_sets, item_keys, "frequency", ("set_a", "set_b")
        )
        .filter("camp_a != camp_b")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(
            _min_ratio_sql(
                "least(reach_a, reach_b)", min_overlap_ratio, "size_a + size_b"
            )
        )
        .selectExpr(*scope, "set_a", "set_b", "size_a + size_b AS sizes")
        .distinct()
    )
