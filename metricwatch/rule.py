"""Alert rule configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AlertRule:
    """Rule that fires when a series' last ``window_size`` readings all meet or exceed the current sample's limit.

    Attributes:
        window_size: Number of consecutive readings that must meet or exceed the limit.
        default_threshold: Threshold for hosts missing from the threshold table.
        null_threshold: Threshold for hosts whose stored threshold is null.
        unreadable_reading: Fallback reading for values that cannot be parsed as integers. Set above
            100 so that a broken probe is noticed.
        night_from: Hour at which the night period starts (inclusive).
        night_until: Hour at which the night period ends (exclusive).
        night_addition: Offset added to the threshold at night.
        level: Severity level of the alerts.
    """

    window_size: int = 3
    default_threshold: int = 85
    null_threshold: int = 0
    unreadable_reading: int = 120
    night_from: int = 20
    night_until: int = 7
    night_addition: int = 1
    level: int = 3

    def __post_init__(self) -> None:
        if self.window_size < 1:
            raise ValueError(f"window_size must be at least 1, not {self.window_size}")
        if not (0 <= self.night_from <= 24 and 0 <= self.night_until <= 24):
            raise ValueError("night_from and night_until must be hours from 0 to 24")


DEFAULT_RULE = AlertRule()
