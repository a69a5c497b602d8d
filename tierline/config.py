"""Settings of the customer analytics engine.

Every business rule that a data team may want to change lives here as a
frozen dataclass: the ERP event names that count as sales and returns, the
eligible payment methods, the reference time, the scoring bands, weights and
tier labels. Operators take these objects as arguments and turn them into
Spark literals, so changing a setting never changes a plan's shape.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import asdict, dataclass, field
from decimal import Decimal

# ERP event names that are sales. Matching is exact: case and every space count.
SALE_EVENTS: tuple[str, ...] = (
    "S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN",
    "S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN",
    "S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN",
    "S05 - PV - ACERTO / VENDA CONSIGNADA MODA",
    "S11 - PV - FAT. TROCA MODA - FIS - EST",
    "S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST",
    "S13 - PV - FAT. TROCA BELEZA - FIS - EST",
    "S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS",
    "S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA",
    "S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN",
)

# ERP event names that are returns of sold goods. Exact match as above.
RETURN_EVENTS: tuple[str, ...] = (
    "E09 - PV - DEVOLUÇÃO DE VENDA",
    "E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO",
)

# Payment method descriptions of bank-slip titles, the only ones that count
# for payment behaviour. Exact match.
BANK_SLIP_METHODS: tuple[str, ...] = (
    "BOLETO",
    "BOLETO BANCO ALFA TBS",
    "BOLETO BANCO BETA TBS",
    "BOLETO BANCO GAMA TBS",
    "BOLETO BANCO DELTA TBS",
)

# Label given to movements whose brand is missing.
UNDEFINED_BRAND = "INDEFINIDO"

# Brand texts that mean "no brand" besides null.
MISSING_BRAND_TEXTS: tuple[str, ...] = ("", "null")

# Fixed national holidays as (month, day).
FIXED_HOLIDAYS: tuple[tuple[int, int], ...] = (
    (1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25),
)

# Movable national holidays as day offsets from Gregorian Easter Sunday:
# Carnival Tuesday, Good Friday, Easter Sunday, Corpus Christi.
EASTER_OFFSETS: tuple[int, ...] = (-47, -2, 0, 60)

# Default reference time of a run, in UTC.
DEFAULT_AS_OF = _dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

SECONDS_PER_DAY = 86400


def as_of_epoch(as_of: _dt.datetime | int | None = None) -> int:
    """Epoch seconds of a reference time; naive datetimes are read as UTC."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, int):
        return as_of
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return int(as_of.timestamp())


def month_start_epoch(as_of: _dt.datetime | int | None = None) -> int:
    """Epoch seconds of 00:00 UTC on the first day of the reference month."""
    t = _dt.datetime.fromtimestamp(as_of_epoch(as_of), tz=_dt.timezone.utc)
    return int(t.replace(day=1, hour=0, minute=0, second=0, microsecond=0).timestamp())


@dataclass(frozen=True)
class MovementRules:
    """Which movements are sales or returns, and the period lengths."""

    sale_events: tuple[str, ...] = SALE_EVENTS
    return_events: tuple[str, ...] = RETURN_EVENTS
    revenue_days: int = 365
    cycle_days: int = 180
    undefined_brand: str = UNDEFINED_BRAND
    missing_brand_texts: tuple[str, ...] = MISSING_BRAND_TEXTS


@dataclass(frozen=True)
class ReceivableRules:
    """Which ledger entries count for payment behaviour."""

    entry_type: str = "R"
    methods: tuple[str, ...] = BANK_SLIP_METHODS
    bank_slip_text: str = "boleto"


@dataclass(frozen=True)
class Bands:
    """Lower limits for 10, 8, 6 and 4 points; anything below earns `floor_points`."""

    cuts: tuple[Decimal, Decimal, Decimal, Decimal]
    floor_points: int = 2

    @staticmethod
    def of(*cuts: float | int | str | Decimal, floor_points: int = 2) -> "Bands":
        if len(cuts) != 4:
            raise ValueError("bands need four lower limits, for 10, 8, 6 and 4 points")
        return Bands(tuple(Decimal(str(c)) for c in cuts), floor_points)


@dataclass(frozen=True)
class DiversityRanges:
    """Inclusive brand-count ranges for 10, 8, 6 and 4 points; a missing upper end is open."""

    ranges: tuple[tuple[int, int | None], ...] = ((6, None), (4, 5), (2, 3), (1, 1))
    floor_points: int = 0


@dataclass(frozen=True)
class Weights:
    """Criterion weights. They are used as given and never normalised."""

    revenue: Decimal = Decimal("0.40")
    frequency: Decimal = Decimal("0.25")
    punctuality: Decimal = Decimal("0.15")
    volume: Decimal = Decimal("0.10")
    diversity: Decimal = Decimal("0.10")


@dataclass(frozen=True)
class Tiers:
    """Tier labels and the score limits of the top three tiers."""

    diamond: str = "Diamante"
    gold: str = "Ouro"
    silver: str = "Prata"
    bronze: str = "Bronze"
    diamond_min: Decimal = Decimal("9.1")
    gold_min: Decimal = Decimal("7.5")
    silver_min: Decimal = Decimal("5.0")

    def labels(self) -> tuple[str, str, str, str]:
        return (self.diamond, self.gold, self.silver, self.bronze)


@dataclass(frozen=True)
class ScoringConfig:
    """All settings of the classifier."""

    revenue: Bands = field(default_factory=lambda: Bands.of(50000, 30001, 15001, 5001))
    punctuality: Bands = field(default_factory=lambda: Bands.of(95, 85, 75, 60))
    volume: Bands = field(default_factory=lambda: Bands.of(500, 201, 101, 50))
    diversity: DiversityRanges = field(default_factory=DiversityRanges)
    # Exact purchase-month counts and their points; any other count earns 0.
    frequency_points: tuple[tuple[int, int], ...] = ((6, 10), (5, 8), (4, 6), (3, 4), (2, 4), (1, 2))
    weights: Weights = field(default_factory=Weights)
    tiers: Tiers = field(default_factory=Tiers)

    def to_json(self) -> str:
        """The settings as one line of JSON, so that a run can keep them beside its results."""
        return json.dumps(asdict(self), default=str, ensure_ascii=False, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "ScoringConfig":
        d = json.loads(text)

        def bands(name: str) -> Bands:
            return Bands.of(*d[name]["cuts"], floor_points=d[name]["floor_points"])

        decimals = {k: Decimal(v) for k, v in d["tiers"].items() if k.endswith("_min")}
        return ScoringConfig(
            revenue=bands("revenue"),
            punctuality=bands("punctuality"),
            volume=bands("volume"),
            diversity=DiversityRanges(tuple(map(tuple, d["diversity"]["ranges"])), d["diversity"]["floor_points"]),
            frequency_points=tuple(map(tuple, d["frequency_points"])),
            weights=Weights(**{k: Decimal(v) for k, v in d["weights"].items()}),
            tiers=Tiers(**(d["tiers"] | decimals)),
        )


DEFAULT_MOVEMENT_RULES = MovementRules()
DEFAULT_RECEIVABLE_RULES = ReceivableRules()
DEFAULT_SCORING = ScoringConfig()
