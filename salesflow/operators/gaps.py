"""Gap detection for integer ID sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    lit,
    sequence,
    shiftleft,
    try_subtract,
    when,
)

from salesflow.functions.bits import bits_below, highest_set_bit, clear_bits
from salesflow.operators.id_sets import IDS_PER_WORD, pack_ids
from salesflow.operators.running import add_running_aggregates


def find_sequence_gaps(
    existing: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    """Find the maximal ranges of integers missing from the ``key`` column of ``existing``.

    Returns ``gap_start``, ``gap_end`` and ``offered_ids``, the number of distinct ``candidates`` keys
    in the gap. To avoid enumerating missing IDs or using a range join, both ID sets are packed into
    bitmap words, and each word is annotated with the last existing ID before it. Any ID inside or
    just after a gap can then derive the gap's start from its own word.
    """
    bits = col("_bits")
    bit_position = col("place")
    candidate_words = pack_ids(candidates, key).withColumnRenamed(
        "_bits", "offered_bits"
    )
    words = pack_ids(existing, key).join(candidate_words, "_word", "full").fillna(0)
    words = words.withColumn("last_id", _id_at_bit(highest_set_bit(bits)))
    with_running_max = add_running_aggregates(words, [], ["_word"], {"last_id": F.max})

    run_starts = clear_bits(bits, shiftleft(bits, 1))
    probe_mask = run_starts.bitwiseOR(clear_bits(col("offered_bits"), bits))
    exploded = with_running_max.withColumn(
        "place", explode(sequence(lit(0), lit(IDS_PER_WORD - 1)))
    )
    probes = exploded.where(getbit(probe_mask, bit_position) == 1)

    previous_id = coalesce(
        _id_at_bit(highest_set_bit(bits_below(bits, bit_position))), "last_id_before"
    )
    id_exists = getbit(bits, bit_position) == 1
    gaps = probes.groupBy((previous_id + 1).alias("gap_start")).agg(
        try_subtract(F.min(when(id_exists, _id_at_bit(bit_position))), lit(1)).alias(
            "gap_end"
        ),
        count_if(~id_exists).alias("offered_ids"),
    )
    return gaps.where(col("gap_end") >= col("gap_start"))


def _id_at_bit(bit_position: Column) -> Column:
    return col("_word") * IDS_PER_WORD + bit_position
