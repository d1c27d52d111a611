"""Business constants of the earned-hours method, gathered in one frozen object.

Every job takes a ``PlantRules``; the defaults are the plant's own rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text values the plant's exporter writes for "no value"; they are read as null.
# These are the default missing-value markers of the pandas CSV reader.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


@dataclass(frozen=True)
class PlantRules:
    """Parameters of the earned-hours method."""

    # stage code of the press, the stage whose hours are credited
    press_stage: int = 201
    # plan status of a completed stage
    completed_status: str = "Concluído"
    # plan statuses of an unfinished stage: open and running
    open_statuses: tuple[str, ...] = ("Aberto", "Em Produção")
    # entry types: setup, run, idle and maintenance
    setup_type: str = "Acerto"
    run_type: str = "Produção"
    idle_type: str = "Ocioso"
    maintenance_type: str = "Manutenção"
    # a work order is six ASCII digits with an optional letter suffix
    order_pattern: str = r"^[0-9]{6}[A-Za-z]?\z"
    # credited quantity is capped at this multiple of the planned quantity
    quantity_cap: float = 1.10
    # work ending before this time of day (minutes) belongs to the previous business day
    business_day_cutoff_minutes: int = 6 * 60 + 35
    # shift starts (minutes after midnight) for shift 1, 2 and 3
    shift_start_minutes: tuple[int, int, int] = (6 * 60, 14 * 60, 22 * 60)
    # shift labels for shift 1, 2, 3 and for "no record"
    shift_labels: tuple[str, str, str] = ("1 Turno", "2 Turno", "3 Turno")
    no_shift_label: str = "Sem Registro"
    # the short-run shift rule only labels groups lasting at most this many minutes
    short_run_minutes: float = 30.0
    # measures are rounded half-to-even to this many decimal places
    decimals: int = 3
    # number of salt buckets used to spread a hot key over several tasks
    salt_buckets: int = 16
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)


DEFAULT_RULES = PlantRules()
