"""A Bloom filter in plain Spark SQL, for pre-filtering documents before a selective join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from routebook.functions.expressions import aliased_columns
from routebook.workspace import materialize

MAX_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_NUM_HASHES = 4


def bloom_might_contain(
    keys_df: DataFrame, key_col: str, max_words: int = MAX_WORDS
) -> Column:
    """Return a Bloom filter predicate that is true for every value of ``key_col`` in ``keys_df``.

    ``keys_df`` should be materialized. The predicate is never null and tests a column of the same
    name and type. The filter is blocked: all bits of a key fall within one 64-bit word. The false
    positive rate is about 1 in 200. The size is capped at ``max_words`` (8 MB by default); beyond
    four keys per word, the false positive rate simply rises.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
    word_expr = f"int((xxhash64({key_col}) >>> {6 * _NUM_HASHES}) % {num_words})"
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key_col}) >>> {6 * i} & 63))"
        for i in range(_NUM_HASHES)
    )
    mask_expr = " | ".join(bit_exprs)
    bloom_df = materialize(
        keys_df.select(*aliased_columns(word=word_expr, mask=mask_expr))
        .union(
            keys_df.sparkSession.range(num_words, numPartitions=1).selectExpr(
                "int(id)", "0L"
            )
        )
        .groupBy("word")
        .agg(*aliased_columns(mask="bit_or(mask)"))
        .selectExpr("sort_array(collect_list(struct(word, mask))).mask")
    )
    return (
        get(bloom_df.scalar(), expr(word_expr))
        .bitwiseAND(expr(mask_expr))
        .eqNullSafe(expr(mask_expr))
    )
