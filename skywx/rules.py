"""Business rules shared by multiple jobs."""

from typing import NamedTuple


class Band(NamedTuple):
    """Inclusive bounds, in seconds, on a report's timestamp minus a reading's timestamp."""

    least_s: int
    greatest_s: int

    @property
    def width_s(self) -> int:
        """The number of whole seconds inside the band."""
        return self.greatest_s - self.least_s + 1

    @property
    def mirrored(self) -> "Band":
        """The equivalent band with the two sides of the join swapped."""
        return Band(-self.greatest_s, -self.least_s)


# Latitude and longitude of the home airports. Distance ties go to the airport listed later.
HOME_AIRPORTS = {
    "Barcelona": (41.9774, 2.08),
    "Girona": (41.9028, 2.8214),
    "Tarragona": (41.1184, 1.25),
}
# Latitude and longitude of the city centres, where the home cities' weather is polled.
HOME_CITY_CENTRES = {
    "Barcelona": ("41.3874", "2.1686"),
    "Tarragona": ("41.1189", "1.2445"),
    "Girona": ("41.9794", "2.8214"),
}
EARTH_RADIUS_KM = 6371.0

# A report joins to weather readings from 1 minute before it to 30 minutes after it.
JOIN_BAND = Band(-1800, 60)
# A reading is valid for its city for 30 minutes after its timestamp.
RECENT_WEATHER_BAND = Band(0, 1800)

# Records ingested more than this long after their event time count as delayed.
FLIGHT_DELAY_LIMIT_S = 60
WEATHER_DELAY_LIMIT_S = 1800

# Placeholder that a transponder sends when no call sign was entered.
UNSET_CALL_SIGN = "00000000"
# A gap between reports longer than this ends a flight leg.
LEG_GAP_S = 600
LOW_ALTITUDE_FT = 10_000
# Speeds and altitudes outside these limits indicate faulty reports.
MAX_SPEED_KMH = 1300
PLAUSIBLE_ALTITUDE_FT = (-2000, 60_000)

MODERATE_WIND_KMH = 20
CALM_WIND_KMH = 30
HIGH_WIND_KMH = 40
