"""Default values of the job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Jobs never read the system clock, which keeps reports reproducible. Scheduled callers pass their
# own ``as_of``; the CLI defaults to the current time.
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Models are trained on sales before this cutoff; the last week is held out for evaluation.
TRAINING_CUTOFF = datetime(2024, 1, 24, tzinfo=timezone.utc)

# Maximum age of a social account's latest snapshot before the account is due for a refresh.
REFRESH_HOURS = 3


@dataclass(frozen=True)
class Hosts:
    """Hostnames used to parse stored social URLs and build request URLs."""

    discord: str = "discord.example"
    discord_short: str = "dsc.example"
    twitter: str = "twitter.example"
    twitter_widgets: str = "cdn.twitter.example"
    marketplace: str = "api.market.example"
