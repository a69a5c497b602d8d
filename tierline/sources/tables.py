"""Lazy access to the typed ERP tables under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .erp import (
    conform_allowlist,
    conform_movements,
    conform_parties,
    conform_receivables,
    movement_partitions,
    read_raw,
    type_movements,
)


class ErpTables:
    """The exports of one ERP snapshot, read with declared schemas and typed on use.

    `movements` is typed row by row and still holds re-delivered copies: the
    operators deduplicate after their own filters, which the scan can push
    down. `distinct_movements` is the fully deduplicated typed table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def customers(self) -> DataFrame:
        return conform_parties(self.raw("parties"))

    @cached_property
    def movements(self) -> DataFrame:
        return type_movements(self.raw("movements"))

    @cached_property
    def distinct_movements(self) -> DataFrame:
        raw = self.raw("movements")
        return conform_movements(raw, movement_partitions(raw))

    @cached_property
    def receivables(self) -> DataFrame:
        return conform_receivables(self.raw("receivables"))

    @cached_property
    def allowlist(self) -> DataFrame:
        return conform_allowlist(self.raw("allowlists"))

    @cached_property
    def profile_store(self) -> DataFrame:
        return self.raw("profile_store")
