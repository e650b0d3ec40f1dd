"""Business constants that the models take as parameters."""

from dataclasses import dataclass
from datetime import date, datetime

# The end of the reporting period, in UTC. Jobs called from Python use it instead of the current time, so
# reruns are reproducible. The CLI defaults to the current time.
DEFAULT_AS_OF = datetime(2026, 6, 30)


@dataclass(frozen=True)
class Settings:
    """Business thresholds and the monitored campaign, incident, processor and industry."""

    bad_fit_campaign_id: int = 310000017
    incident_release_id: int = 520000018
    incident_feature: str = "ocr_upload"
    incident_window: tuple[datetime, datetime] = (
        datetime(2025, 8, 15),
        datetime(2025, 8, 25),
    )
    incident_weeks: tuple[date, date] = (date(2025, 8, 11), date(2025, 8, 25))
    flagged_list_version: str = "v2026.03"
    focus_processor: str = "Helios Acquiring"
    focus_industry: str = "Subscription Box / DTC Recurring"
    high_churn_risk: float = 0.70
    early_churn_days: int = 90
    funnel_min_age_days: int = 30
    calendar: tuple[date, date] = (date(2020, 1, 1), date(2034, 12, 31))


DEFAULT_SETTINGS = Settings()
