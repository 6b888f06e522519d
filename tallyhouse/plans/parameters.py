"""Default reporting periods, page URLs and channel rules used by the plans."""

from datetime import date

LAST_DAY = date(2023, 3, 31)
MATCH_DAY = date(2016, 1, 1)
LAST_SEASON = 2022
LAST_FILM_YEAR = 2022

EXPERIMENT_PAGE = "/tasks"
SIGNUP_PAGE = "/signup"
SIGNUP_COMPLETE_URL = "/api/v1/user"

# (referrer substring, channel) pairs, evaluated in order; the first match wins.
CHANNEL_RULES = (
    ("crewvane", "Crewvane"),
    ("t.ex", "Tessik"),
    ("zentrawl", "Zentrawl"),
    ("crwv", "Crewvane"),
    ("quillmoor", "On Site"),
    ("tallowmere", "On Site"),
)
