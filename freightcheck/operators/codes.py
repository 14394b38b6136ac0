"""Lookup ids for the codes of carriers, states, review statuses and processing stages.

A lookup is a short list that the caller gives: code to id. It becomes a literal
in the plan, so resolving codes needs no join. Codes are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered(*codes: str) -> dict[str, int]:
    """The codes with ids from 1."""
    return {code: i + 1 for i, code in enumerate(codes)}


@dataclass(frozen=True)
class Lookups:
    """Ids of all codes that stored tables refer to."""
    carriers: dict[str, int] = field(default_factory=lambda: numbered("COLDCHAIN", "LINEHAUL", "PARCEL"))
    states: dict[str, int] = field(default_factory=lambda: numbered("NSW", "VIC", "QLD", "WA", "SA", "TAS", "NT", "ACT"))
    statuses: dict[str, int] = field(default_factory=lambda: numbered("PENDING", "PERMISSION", "APPROVED", "REJECTED"))
    stages: dict[str, int] = field(default_factory=lambda: numbered(
        "EXTRACTED", "SUPPLIERMATCH", "RATECARDMATCH", "ORDERMATCH", "READY", "APPROVEDFORPAYMENT"))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Each lookup as a table of ``id`` and ``code``, by the name it is stored under."""
        return {f"{name}_lookup": spark.createDataFrame([(i, code) for code, i in getattr(self, name).items()],
                                                        "id int, code string").coalesce(1)
                for name in ("carriers", "states", "statuses", "stages")}


def code_id(code: Column | str, lookup: dict[str, int]) -> Column:
    """The id of a code; NULL for one that is unknown, blank or NULL."""
    if not lookup:
        return F.lit(None).cast("int")
    ids = F.create_map(*[F.lit(x) for pair in lookup.items() for x in pair])
    return F.try_element_at(ids, F.col(code) if isinstance(code, str) else code).cast("int")
