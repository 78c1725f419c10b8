"""Array expressions that are not built into Spark."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal from nested lists and dicts. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def scan_array(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator after each array element (a prefix scan). ``aggregate`` returns only the final one.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the previous block's final state.
    """

    def accumulate(
        items: Column, seed: Column, merge_fn: Callable[[Column, Column], Column]
    ) -> Column:
        def append_state(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(merge_fn(F.element_at(acc, -1), x)))

        return F.aggregate(items, F.array(seed), append_state)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        seeds = accumulate(
            F.slice(blocks, 1, F.size(blocks) - 1),
            initial,
            lambda acc, block: F.aggregate(block, acc, merge),
        )
        block_states = F.zip_with(
            blocks,
            seeds,
            lambda block, seed: F.slice(
                accumulate(block, seed, merge), 2, _SCAN_BLOCK_SIZE
            ),
        )
        return F.flatten(block_states)

    return let(let(values, split_into_blocks), scan_blocks)
