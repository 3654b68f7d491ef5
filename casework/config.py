"""Run configuration: every business constant of the routing pipeline in one frozen object.

Jobs never read the wall clock. The clock of a run (``clock_local``) is part of the
configuration so that reruns and restarts of a day's run give the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class LocationRule:
    """Where the state and city of a case live in its form fields.

    ``pattern`` is a SQL LIKE pattern over the folded header process name; the first rule
    that matches decides which (process, field) pairs carry state and city.
    """

    pattern: str
    process_ids: tuple[int, ...]
    state_field: int
    city_field: int


# Location rules in match order: the non-assistance regulator rule must come before the
# assistance one, since the second pattern also matches the first kind of name.
LOCATION_RULES = (
    LocationRule("%NIP%NAO ASSISTENCIAL%", (2202,), 431, 432),
    LocationRule("%OUVIDORIA%", (1101, 1102, 1103), 411, 412),
    LocationRule("%REDES SOCIAIS%", (4402,), 451, 452),
    LocationRule("%NIP%ASSISTENCIAL%", (2201,), 421, 422),
    LocationRule("%ENTIDADES DE CLASSE%", (3301, 3302), 441, 442),
)


@dataclass(frozen=True)
class Config:
    """Constants of one run of the routing pipeline."""

    # Clock of the run as local wall-clock time, and the local zone.
    clock_local: str = "2025-03-12 12:00:00"
    local_zone: str = "America/Sao_Paulo"
    # The one team whose analysts own cases through the ledger.
    home_team: str = "NÚCLEO NACIONAL DE CASOS"
    # Step description of the opening step, which is not real work.
    opening_step: str = "ABERTURA"
    # Placeholder meaning "unknown" in text columns.
    unknown_text: str = "NAO INFORMADO"
    # Processes with an id below this are routed by their own name.
    routed_process_below: int = 6000
    # Worklist activities must belong to a process with an id below this.
    worklist_process_below: int = 7000
    # Case ids kept out of the worklist.
    denied_case_ids: tuple[int, ...] = ()
    # Regulator specialist: cases whose text asks for a transfer go to this person.
    specialist: str = "AURÉLIO QUARVELO"
    specialist_keywords: tuple[str, ...] = ("trans", "redesignação")
    specialist_group_marker: str = "NIP"
    specialist_note: str = "Case directed to the regulator specialist at the request in its text."
    # Business days and backlog.
    # Holidays besides the national ones, as ISO dates.
    further_holidays: tuple[str, ...] = ()
    customer_deadline_days: int = 5
    backlog_after_days: int = 5
    # Hide cases whose assignee is still marked for handover.
    hide_departing: bool = True
    # How many recent steps of the last handler to keep.
    recent_steps: int = 3
    # Breach scope: cases started after this date, of processes whose name contains a marker.
    breach_started_after: str = "2024-12-31"
    breach_process_markers: tuple[str, ...] = ("OUVIDORIA", "NIP")
    location_rules: tuple[LocationRule, ...] = LOCATION_RULES
    # Acronyms restored after title-casing labels.
    label_acronyms: tuple[str, ...] = ("NIP", "GIH")
    # Risk: plan words that mark a premium plan, and the litigation word.
    premium_plan_words: tuple[str, ...] = ("BLACK", "ONE")
    litigation_word: str = "JUDICIAL"
    # Report families by process name prefix, and process ids whose exact names are "OTHER".
    family_prefixes: tuple[tuple[str, str], ...] = (
        ("OUVIDORIA", "OMBUDSMAN"),
        ("ENTIDADES DE CLASSE", "OMBUDSMAN"),
        ("REDES SOCIAIS", "OMBUDSMAN"),
        ("NIP", "REGULATOR"),
    )
    other_family_process_ids: tuple[int, ...] = (5501, 5502, 5503, 5504, 5505, 5506)
    family_order: tuple[str, ...] = ("OMBUDSMAN", "REGULATOR", "OTHER", "UNMAPPED")

    @property
    def today(self) -> str:
        return self.clock_local[:10]

    @property
    def tomorrow(self) -> str:
        return (dt.date.fromisoformat(self.today) + dt.timedelta(days=1)).isoformat()

    def with_(self, **changes) -> Config:
        return replace(self, **changes)


DEFAULT = Config()
