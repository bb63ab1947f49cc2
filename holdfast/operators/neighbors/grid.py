"""A similarity join for small-integer vectors, implemented as an equi-join.

Encoded features lie on an integer grid, where every position has a 64-bit address. Each row emits
probes for its own address and those one unit step away, and the address is used as the join key.
Two positions that differ by at most one step on each of two axes therefore share a probe address.
No vector distances are computed, and regardless of data skew, at most ``2 * axes + 1`` distinct
vectors probe any address.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    greatest,
    least,
    posexplode,
    rint,
    signum,
    sqrt,
)

from holdfast.functions import sql_text
from holdfast.functions.draws import uniform
from holdfast.schema import SEED

# Exclusive upper bound: at this radius, a pair can be three steps apart.
MAX_RADIUS = math.sqrt(3)

_ADDRESS_SPACE_SIZE = 2**62
_EXACT_INTEGER_LIMIT = 2**52


@dataclass(frozen=True)
class Grid:
    """An integer grid defined by the bounds and address stride of each axis."""

    lowest: Sequence[int]
    highest: Sequence[int]
    strides: Sequence[int]

    @classmethod
    def around(cls, df: DataFrame, vector: str) -> "Grid | None":
        """Return the vectors' bounding grid, or None if they are non-integer or out of range."""
        value = col("value")
        is_integer = bool_and(
            (value == rint(value)) & (F.abs(value) < _EXACT_INTEGER_LIMIT)
        )
        axes = sorted(
            df.select(posexplode(vector).alias("axis", "value"))
            .groupBy("axis")
            .agg(
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                is_integer.alias("whole"),
            )
            .collect()
        )
        if not axes or not all(axis.whole for axis in axes):
            return None
        mins = [int(axis.low) for axis in axes]
        maxes = [int(axis.high) for axis in axes]
        lengths = [high - low + 1 for low, high in zip(mins, maxes)]
        *strides, num_addresses = accumulate(lengths, operator.mul, initial=1)
        return (
            cls(mins, maxes, strides) if num_addresses < _ADDRESS_SPACE_SIZE else None
        )

    def pairs_within(
        self, left: DataFrame, right: DataFrame, id_col: str, vector: str, radius: float
    ) -> DataFrame:
        """Return an edge from each left row to every right row at most ``radius`` away."""
        if not 0 <= radius < MAX_RADIUS:
            raise ValueError(
                f"A grid join needs a radius from 0 to below {MAX_RADIUS}."
            )

        def build_probes(df: DataFrame, expand: bool, *names: str) -> DataFrame:
            # Force a sort-merge join: Spark estimates a side's size before the explode and would
            # otherwise broadcast it regardless of its actual size.
            return (
                self._offers(df, id_col, vector, expand)
                .toDF(*names, "address")
                .hint("merge")
            )

        joined = build_probes(
            left, radius >= math.sqrt(2), "anchor_id", "left_move"
        ).join(build_probes(right, radius >= 1, "neighbor_id", "right_move"), "address")
        # A pair can match at two addresses. Deduplicate by keeping the match where the right row
        # has the larger absolute offset.
        offsets = col("left_move"), col("right_move")
        deduplicated = joined.filter(
            (offsets[0] == 0) | (F.abs(offsets[0]) < F.abs(offsets[1]))
        )
        edges = deduplicated.select("anchor_id", "neighbor_id", _distance(*offsets))
        return edges.filter(col("distance") <= radius)

    def most_pairs(
        self, df: DataFrame, id_col: str, vector: str, recall: float, seed: int = SEED
    ) -> DataFrame:
        """Return each pair of distinct rows up to two steps apart with probability ``recall``.

        The lower ID comes first. A pair can match at two addresses, so randomly dropping a third
        of all addresses loses only about a tenth of the pairs. The remaining probes are shuffled
        once and reused for both sides of the self-join.
        """

        def is_sampled(address: Column) -> Column:
            return uniform(seed, "address", address) >= math.sqrt(1 - recall)

        address = col("address")
        offsets = (col("left_move"), col("right_move"))
        probes = (
            self._offers(df, id_col, vector, True)
            .filter(is_sampled(address))
            .hint("merge")
        )
        joined = probes.toDF("anchor_id", "left_move", "address").join(
            probes.toDF("neighbor_id", "right_move", "address"), "address"
        )
        alt_address = address - offsets[0] - offsets[1]
        is_first = (offsets[0] < offsets[1]) & (
            (address < alt_address) | ~is_sampled(alt_address)
        )
        ids = "anchor_id", "neighbor_id"
        edges = joined.filter(is_first).select(
            least(*ids), greatest(*ids), _distance(*offsets)
        )
        return edges.toDF(*ids, "distance")

    def _offers(
        self, df: DataFrame, id_col: str, vector: str, expand: bool
    ) -> DataFrame:
        """Emit probes for each row's address and, if ``expand``, its in-bounds adjacent addresses.

        Each probe has the row ``id``, the offset ``move`` (0 for the row's own position) and the
        resulting ``address``.
        """
        terms, offsets = [], ["0L"]
        for axis, (low, high, stride) in enumerate(
            zip(self.lowest, self.highest, self.strides)
        ):
            value = f"bigint({sql_text.quoted(vector)}[{axis}])"
            terms.append(f"({value} - {low}) * {stride}")
            if expand:
                offsets += [f"if({value} > {low}, -{stride}L, NULL)"]
                offsets += [f"if({value} < {high}, {stride}L, NULL)"]
        base_exprs = (
            f"{sql_text.quoted(id_col)} AS id",
            f"{sql_text.balanced_sum(terms)} AS start",
        )
        return (
            df.selectExpr(*base_exprs, f"array({', '.join(offsets)}) AS moves")
            .selectExpr("id", "start", "explode(moves) AS move")
            .filter("move IS NOT NULL")
            .selectExpr("id", "move", "start + move AS address")
        )


def _distance(left_offset: Column, right_offset: Column) -> Column:
    return sqrt(signum(F.abs(left_offset)) + signum(F.abs(right_offset))).alias(
        "distance"
    )
