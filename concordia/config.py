"""Policy constants of the harmonization job.

The defaults are the values the quarterly job uses. They are gathered here so that a
run can change one (for example the home country) without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Country whose records are preferred as masters.
    home_country: str = "US"
    # Status values that make a record live.
    whitelist_status: str = "whitelist"
    active_status: str = "active"
    # Seniority codes counted as manager level or above, most senior first.
    manager_levels: tuple[str, ...] = ("brd", "chf", "vp", "dir", "mgr")
    # The only person source counted from the position table.
    person_source: str = "siq"
    # Contact flags must equal this text to count the contact.
    flag_ok: str = "0"
    # Revenue is stored in millions; deliveries use whole units.
    revenue_multiplier: float = 1e6
    # Logo addresses containing this text, in any letter case, are placeholders.
    logo_placeholder: str = "static"
    # Separator of the industry-code list.
    code_separator: str = "|"
    # Location-level columns the duplicate-master audit ignores.
    audit_ignore: tuple[str, ...] = ("country_code", "digits", "location_id", "updated_at")
    # Every status a company row may carry; anything else is quarantined.
    known_statuses: tuple[str, ...] = ("whitelist", "active", "inactive", "blacklist", "deleted")
    # Labels of the three election rules.
    rule_labels: tuple[str, str, str] = ("Rule - 1", "Rule - 2", "Rule - 3")
    # Number of salt buckets used to spread a hot join key over several tasks.
    salt_buckets: int = 32
    # A domain's master-sibling pairs are spread over one task for each so many pairs.
    pairs_per_task: int = 10_000_000

    @property
    def live_statuses(self) -> tuple[str, str]:
        return (self.whitelist_status, self.active_status)


DEFAULT_POLICY = Policy()
