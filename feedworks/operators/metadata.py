"""Side-file metadata appended to data rows as typed columns.

Chosen keys of each file's ``key=value`` side file become constant columns of
that file's data rows, in the order requested.  Keys are matched ignoring
case.  Metadata is one small row per file, joined to the data rows by file
with ``lookup_join`` (broadcast while the number of files is bounded).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import lookup_join
from feedworks.operators.typing import lenient_cast, parse_type_list


class MetadataError(ValueError):
    """A requested key clashes with a data column."""


def attach_metadata(
    data: DataFrame,
    props: DataFrame,
    spec: str,
    by: str = "file",
    missing: str = "error",
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append side-file keys listed in ``spec`` (``'date:INT,location:STRING'``).

    ``props`` holds (``by``, key, value) with lower-case keys, one row per key
    (see ``latest_properties``).  ``missing='error'`` fails the query when a
    file lacks a requested key, naming it; ``missing='null'`` gives NULL.
    ``rename`` maps a key to its output column name.
    """
    wanted = parse_type_list(spec)
    rename = dict(rename or {})
    out_names = [rename.get(k, k) for k, _ in wanted]
    data_cols = {c.lower() for c in data.columns if c != by}
    clash = [n for n in out_names if n.lower() in data_cols]
    if clash:
        raise MetadataError(f"metadata keys clash with data columns: {clash}")
    per_file = props.groupBy(by).agg(
        *[F.max(F.when(F.col("key") == F.lit(k.lower()), F.col("value"))).alias(f"__m{i}") for i, (k, _) in enumerate(wanted)],
    )
    joined = lookup_join(data, per_file, by, "left", materialize=True)
    if missing == "error":
        for i, (k, _) in enumerate(wanted):
            absent = F.col(f"__m{i}").isNull()
            joined = joined.where(
                F.when(absent, F.raise_error(F.concat(F.lit(f"side file lacks key '{k}' for "), F.col(by)))).otherwise(
                    F.lit(True)
                )
            )
    elif missing != "null":
        raise ValueError("missing must be 'error' or 'null'")
    typed = [lenient_cast(F.col(f"__m{i}"), t).cast(t).alias(name) for i, ((_, t), name) in enumerate(zip(wanted, out_names))]
    return joined.select(*data.columns, *typed)
