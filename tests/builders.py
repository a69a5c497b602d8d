"""Small raw tables built row by row for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from tierline.sources.erp import RAW_MOVEMENTS, RAW_PARTIES, RAW_RECEIVABLES

UTC = dt.timezone.utc
SALE = "S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN"
RETURN = "E09 - PV - DEVOLUÇÃO DE VENDA"
OTHER = "T01 - TRANSFERENCIA"


def epoch(y, mo, d, h=0, mi=0, s=0) -> int:
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC).timestamp())


def movement(mid, code, event, direction, cancelled, moved_at, final=None, gross=None, qty=None, brand=None, total=None, plain=None):
    return (mid, code, event, direction, cancelled, moved_at, qty, brand, final, gross, total, plain)


def receivable(eid, code, due_at, paid_at=None, settled=None, net=None, initial=None, paid_amount=None,
               method="BOLETO", entry_type="R", replaced=False, is_title=True, keys=None, doc=1):
    k = keys if keys is not None else (code, None, None, None, None)
    return (eid, *k, doc, entry_type, replaced, is_title, settled, None, method, due_at, paid_at, paid_amount, net, initial)


def movements_df(spark, rows):
    return spark.createDataFrame(rows, RAW_MOVEMENTS)


def receivables_df(spark, rows):
    return spark.createDataFrame(rows, RAW_RECEIVABLES)


def parties_df(spark, rows):
    return spark.createDataFrame(rows, RAW_PARTIES)
