"""Landed files, one text line per row: trade data and side files inside ZIP
archives, and tab-separated player score files.

The line table is ``(file, entry, line_no, line)``; ``entry`` is the path
inside an archive, NULL for a plain file.  Each archive holds ``data.txt``, a
header CSV of trades, and ``env.txt``, its ``key=value`` metadata.

Every job here is a projection and aggregation over lines; concatenations in
line order are built per file first and then per key, so no single task sees
all lines of a key at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import parse_int, parse_long, split_fields, trim_ctl
from feedworks.operators.filtering import keep_where
from feedworks.operators.joins import lookup_join
from feedworks.operators.metadata import attach_metadata
from feedworks.operators.typing import lenient_cast, parse_type_list
from feedworks.session import default_parallelism, new_output_path, write_table
from feedworks.sources import tables
from feedworks.sources.delimited import fields_of_lines, write_csv_folders
from feedworks.sources.properties import key_values, latest_properties

DATA_ENTRY = "data.txt"
SIDE_ENTRY = "env.txt"
# Side-file keys the properties scan keeps.
SCAN_KEYS = ["date", "location", "filetype"]
# The declared trade line schema, by position.
TRADE_LINE_SCHEMA = "assetid:LONG,currency:STRING,amount:INT,tradeType:STRING,name:STRING"
# Side-file keys the transpose job appends, with their types.
TRANSPOSE_KEYS = "date:INT,location:STRING,filetype:STRING"
# Rows that one task writes into a file's own folder.
TASK_ROWS = 1_000_000
PLAYER_FIELDS = ["first_name", "last_name", "country", "match", "score"]


# ---------------------------------------------------------------- side files

def properties_scan(lines: DataFrame, keys=SCAN_KEYS) -> DataFrame:
    """Per archive and chosen side-file key (lower case), the value of its last line."""
    side = lines.where(F.col("entry") == F.lit(SIDE_ENTRY))
    return latest_properties(side, keys=keys).select("file", "key", "value")


def env_key_values(lines: DataFrame) -> DataFrame:
    """Per key of every metadata entry (name starting 'env'): its values
    concatenated in (file, entry, line_no) order, their count, and the sorted
    distinct values."""
    kv = key_values(lines.where(F.col("entry").startswith("env")))
    per_entry = kv.groupBy("key", "file", "entry").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("__lines"),
        F.count(F.lit(1)).alias("__n"),
    )
    per_entry = per_entry.select(
        "key", "file", "entry", "__n", F.array_join(F.transform("__lines", lambda s: s["value"]), "").alias("__part")
    )
    joined = per_entry.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("file", "entry", "__part"))).alias("__parts"),
        F.sum("__n").alias("n"),
    )
    joined = joined.select("key", F.array_join(F.transform("__parts", lambda s: s["__part"]), "").alias("joined"), "n")
    values = kv.select("key", "value").distinct().groupBy("key").agg(F.sort_array(F.collect_list("value")).alias("values"))
    return joined.join(values, "key").select("key", "joined", F.col("n").cast("bigint").alias("n"), "values")


# ---------------------------------------------------------------- trade data lines

def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of the trade data entries after the header line."""
    return lines.where((F.col("entry") == F.lit(DATA_ENTRY)) & (F.col("line_no") > 1))


def typed_trade_lines(lines: DataFrame, spec: str = TRADE_LINE_SCHEMA) -> DataFrame:
    """Non-empty data lines cast by position to the declared schema, leniently."""
    fields = parse_type_list(spec)
    rows = data_lines(lines).where(F.col("line") != F.lit(""))
    parts = split_fields(F.col("line"), ",")
    cols = [lenient_cast(F.get(parts, i), t).cast(t).alias(n) for i, (n, t) in enumerate(fields)]
    return rows.select("file", "line_no", *cols)


def line_reason() -> F.Column:
    parts = split_fields(F.col("line"), ",")
    return (
        F.when(F.col("line") == F.lit(""), F.lit("empty"))
        .when(F.size(parts) < 5, F.lit("too_few_fields"))
        .when(parse_long(F.get(parts, 0)).isNull(), F.lit("bad_assetid"))
        .when(parse_int(F.get(parts, 2)).isNull(), F.lit("bad_amount"))
    )


def split_trade_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing data lines, failing ones with the first reason)."""
    tagged = data_lines(lines).withColumn("reason", line_reason())
    passing = keep_where(tagged, F.col("reason").isNull(), ["file", "line_no", "line"])
    failing = keep_where(tagged, F.col("reason").isNotNull(), ["file", "line_no", "line", "reason"])
    return passing, failing


# The columns of the trade data entries, found by name in each archive's header line.
DATA_COLUMNS = ["assetid", "currency", "amount", "tradeType", "name"]


def data_rows(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Data rows as text columns, each field found by name in its own
    archive's header line (so archives may order their columns differently);
    empty lines skipped, missing fields and columns NULL.

    Headers are one small row per archive, joined to the data lines by file.
    """
    columns = columns or DATA_COLUMNS
    data = lines.where(F.col("entry") == F.lit(DATA_ENTRY))
    names = F.transform(split_fields(trim_ctl(F.col("line")), ","), lambda n: trim_ctl(n))
    headers = data.where(F.col("line_no") == 1).select("file", names.alias("__header"))
    rows = data.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).select("file", "line")
    joined = lookup_join(rows, headers, "file", "left", materialize=True)
    parts = split_fields(F.col("line"), ",")
    fields = [F.get(parts, F.array_position(F.col("__header"), F.lit(c)).cast("int") - 1).alias(c) for c in columns]
    return joined.select("file", *fields)


def side_properties(lines: DataFrame) -> DataFrame:
    return latest_properties(lines.where(F.col("entry") == F.lit(SIDE_ENTRY)))


def transpose(lines: DataFrame, spec: str = TRANSPOSE_KEYS) -> DataFrame:
    """Each data row with the requested side-file keys as typed columns; a
    missing key fails the job."""
    return attach_metadata(data_rows(lines), side_properties(lines), spec, missing="error")


def attach_trade_metadata(lines: DataFrame, missing: str = "null") -> DataFrame:
    """Typed trade rows with the archive's date and trade type (text).
    ``missing`` says what an archive without them gives: ``null`` or an ``error``."""
    rows = data_rows(lines)
    typed = rows.select(
        "file",
        parse_long("assetid").alias("assetid"),
        "currency",
        parse_int("amount").alias("amount"),
        "tradeType",
        "name",
    )
    return attach_metadata(
        typed, side_properties(lines), "date:STRING,tradetype:STRING", missing=missing, rename={"tradetype": "envTradetype"}
    )


def archive_trade_totals(trades: DataFrame) -> DataFrame:
    """Trades with their archive's metadata, totalled per business date, trade type and currency."""
    return trades.groupBy("date", "envTradetype", "currency").agg(
        F.count_distinct("file").alias("archives"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.count_if(F.col("amount").isNull()).alias("unread_amounts"),
    )


# ---------------------------------------------------------------- player files

def player_lines(lines: DataFrame) -> DataFrame:
    """Fields of the tab-separated player files (plain files ending '.tsv')."""
    rows = lines.where(F.col("entry").isNull() & F.col("file").endswith(".tsv"))
    rows = rows.where(F.size(split_fields(F.col("line"), "\t")) >= 5)
    return fields_of_lines(rows.select("file", "line_no", "line"), "line", "\t", PLAYER_FIELDS, trim=True)


def latest_score_maps(players: DataFrame, score: F.Column) -> DataFrame:
    """Per player, a map from match to the score of its last line in (file, line_no) order."""
    keyed = players.select("first_name", "last_name", "country", "match", "file", "line_no", score.alias("score"))
    latest = keyed.groupBy("first_name", "last_name", "country", "match").agg(
        F.max(F.struct("file", "line_no", "score")).alias("__last")
    )
    return latest.groupBy("first_name", "last_name", "country").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col("match"), F.col("__last.score"))))).alias("scores")
    )


def player_score_maps(lines: DataFrame) -> DataFrame:
    """Per player, a map from match to the text score of its last line."""
    return latest_score_maps(player_lines(lines), F.col("score"))


def int_player_score_maps(lines: DataFrame) -> DataFrame:
    """As ``player_score_maps`` with integer scores; unreadable scores are
    dropped first, so an earlier valid score survives a later bad one."""
    players = player_lines(lines).withColumn("__score", parse_int("score")).where(F.col("__score").isNotNull())
    return latest_score_maps(players, F.col("__score"))


# ---------------------------------------------------------------- jobs over a folder of tables

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "feed_lines")


def run_properties_scan(spark, tables_dir):
    return properties_scan(_lines(spark, tables_dir))


def run_env_key_values(spark, tables_dir):
    return env_key_values(_lines(spark, tables_dir))


def run_typed_trade_lines(spark, tables_dir):
    return typed_trade_lines(_lines(spark, tables_dir))


def run_trade_line_quarantine(spark, tables_dir):
    passing, failing = split_trade_lines(_lines(spark, tables_dir))
    write_table(passing, "trade_lines_passing")
    return write_table(failing, "trade_lines_quarantine")


def spread_by_file(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The rows dealt by file over at least as many tasks as there are cores.

    Writing a folder per file takes time even for few rows, so small data is
    spread too.  A file of up to ``task_rows`` rows stays in one task and a
    larger one is split, by a hash of its rows.
    """
    sizes = write_table(rows.groupBy("file").agg(F.count(F.lit(1)).alias("__rows")), "file_rows")
    tasks = max(default_parallelism(rows.sparkSession) or 1, (sizes.agg(F.sum("__rows")).first()[0] or 0) // task_rows)
    large = sizes.where(F.col("__rows") > task_rows).select("file", F.ceil(F.col("__rows") / task_rows).alias("__pieces"))
    piece = F.pmod(F.xxhash64(*rows.columns), F.coalesce("__pieces", F.lit(1)))
    return lookup_join(rows, large, "file", "left").repartition(tasks, "file", piece).select(*rows.columns)


def run_config_transpose(spark, tables_dir, output_path: str | None = None):
    """The transpose job; with ``output_path`` each archive's rows are also
    written as header CSV (one folder per archive)."""
    result = transpose(_lines(spark, tables_dir))
    stored = write_table(result, "transpose")
    if output_path:
        write_csv_folders(spread_by_file(stored), output_path, "file")
    return stored


def run_config_transpose_with_output(spark, tables_dir):
    return run_config_transpose(spark, tables_dir, new_output_path(spark, "transpose_csv"))


def run_archive_trade_totals(spark, tables_dir):
    trades = attach_trade_metadata(tables.load(spark, tables_dir, "feed_lines"), missing="error")
    return write_table(archive_trade_totals(trades), "archive_trade_totals")


def run_attach_trade_metadata(spark, tables_dir):
    return attach_trade_metadata(_lines(spark, tables_dir))


def run_player_score_maps(spark, tables_dir):
    return player_score_maps(_lines(spark, tables_dir))


def run_int_player_score_maps(spark, tables_dir):
    return int_player_score_maps(_lines(spark, tables_dir))
