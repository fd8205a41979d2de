"""Deployment settings and their defaults."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Games tracked by default, keyed by app ID.
FOCUS_GAMES = {10: "Tinwhistle Siege", 562810: "Lantern Ledger", 2383760: "Marrow Kart"}


@dataclass(frozen=True)
class FeedConfig:
    """Feed endpoints and default values for null run settings.

    ``{appid}`` in a URL is a placeholder for the app ID.
    """

    forecast_url: str = "https://weather.example/v1/forecast"
    latitude: str = "52.52"
    longitude: str = "13.41"
    past_days: int = 10
    hourly_measures: Sequence[str] = (
        "temperature_2m",
        "apparent_temperature",
        "relative_humidity_2m",
        "precipitation",
        "wind_speed_10m",
        "weather_code",
    )
    daily_measures: Sequence[str] = (
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
    )

    app_details_url: str = "https://store.example/api/appdetails?appids={appid}"
    app_chart_url: str = "https://charts.example/app/{appid}/chart-data.json"
    app_probe_url: str = "https://gamedb.example/app/{appid}/charts/"
    target_app_ids: Sequence[int] = tuple(FOCUS_GAMES)

    listing_url: str = "https://creatures.example/api/v2/creature"
    listing_limit: int = 500


@dataclass(frozen=True)
class FetchPolicy:
    """HTTP client settings. Concurrency is ``threads`` requests per core, capped at ``max_in_flight`` overall."""

    threads: int = 10
    max_in_flight: int | None = None
    timeout_seconds: float = 30.0
    creature_attempts: int = 3
    backoff_seconds: float = 1.0
    user_agent: str = "feedmill/0.1"


@dataclass(frozen=True)
class Settings:
    """Warehouse location, table names and feed configuration for a deployment.

    ``namespaces`` and ``tables`` map default names to their overrides.
    ``namespace_prefix`` lets several deployments share one catalog.

    ``shards`` partitions raw tables and models by location, app or creature, so a load rewrites only
    the affected shards. It cannot be changed once the tables exist.
    """

    warehouse: str
    namespace_prefix: str = ""
    namespaces: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    shards: int = 1
    focus_app_ids: Sequence[int] = tuple(FOCUS_GAMES)
    app_names: Mapping[int, str] = field(default_factory=FOCUS_GAMES.copy)
    feeds: FeedConfig = FeedConfig()
    fetch: FetchPolicy = FetchPolicy()

    @classmethod
    def from_toml(cls, text: str, **overrides) -> "Settings":
        """Parse settings from TOML whose keys match this class's fields. Unknown keys raise an error."""
        config = {**tomllib.loads(text), **overrides}
        if "app_names" in config:
            config["app_names"] = {
                int(appid): name for appid, name in config["app_names"].items()
            }
        config["feeds"] = FeedConfig(**config.get("feeds", {}))
        config["fetch"] = FetchPolicy(**config.get("fetch", {}))
        return cls(**config)
