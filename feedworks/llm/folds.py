"""Which documents are held out of training, by document id."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for about a fifth of the ids, the same ones in every run; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def drawn(share: Column) -> Column:
    """Whether a text is in a sample of ``share`` of all different texts, by its full hash; copies are drawn together."""
    return F.xxhash64("text") / 2.0**64 + 0.5 < share
