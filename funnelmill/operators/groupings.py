"""Helpers for computing several named grouping sets over the same rows with few shuffles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each grouping name to its key columns.
Groupings = Mapping[str, Sequence[str]]


def all_grouping_keys(groupings: Groupings) -> list[str]:
    """Return the sorted, distinct key columns of all ``groupings``."""
    return sorted({key for keys in groupings.values() for key in keys})


def sort_hash(keys: Sequence[str]) -> Column:
    """Return ``_hash``, a leading sort key that avoids string comparisons between groups without changing them."""
    return F.xxhash64(*keys).alias("_hash")


def expand_grouping_sets(
    df: DataFrame, groupings: Groupings, label_col: str, *other_cols: str
) -> DataFrame:
    """Emit each row once per grouping, with the grouping name in ``label_col`` and unused keys set to null.

    A single aggregation by ``label_col`` and all keys then covers every grouping.
    """
    grouping_structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(
                F.when(F.lit(key in keys), F.col(key)).alias(key)
                for key in all_grouping_keys(groupings)
            ),
        )
        for name, keys in groupings.items()
    ]
    return df.select(F.inline(F.array(*grouping_structs)), *other_cols)


def build_prefix_chains(groupings: Groupings) -> list[Groupings]:
    """Arrange ``groupings`` into chains, coarsest first, where each grouping's keys are a prefix of the next one's.

    Sorting by the keys of a chain's last grouping orders the rows for every grouping in that chain.
    """
    chains = []
    for name, keys in sorted(groupings.items(), key=lambda grouping: len(grouping[1])):
        for chain in chains:
            *_, finest_keys = chain.values()
            if set(finest_keys) <= set(keys):
                chain[name] = [
                    *finest_keys,
                    *(key for key in keys if key not in finest_keys),
                ]
                break
        else:
            chains.append({name: list(keys)})
    return chains
