"""Key columns and domain constants shared by all jobs.

A race has events. An *entry* is one athlete in one event of one race, a *split* is the label of a
checkpoint, and a *passing* is a timing record for an entry at a split.
"""

EVENT_KEY = ["race_id", "event_id"]
ENTRY_KEY = ["athlete_id", *EVENT_KEY]
PASSING_KEY = [*ENTRY_KEY, "split_name"]
MAT_KEY = [*EVENT_KEY, "split_name"]
CHECKPOINT_KEY = ["event_id", "split_name"]

PERSONAL_FIELDS = [
    "first_name",
    "surname",
    "gender",
    "nationality",
    "club",
    "birthdate",
]

# Split labels, event kinds, statuses and issue types as written by the timing system.
START = "Salida"
FINISH = "Meta"
STUDY_SPLITS = ("5K", "10K", "15K", "20K", "Meta")
HALF_MARATHON = "media"
MARATHON = "maraton"
STAGE = "etapa"
ROAD_KINDS = (HALF_MARATHON, MARATHON)
DISQUALIFIED = "disqualified"
UNPLACED_STATUSES = ("retired", "not_started", DISQUALIFIED)
TIME_ISSUE = "athleteTime"
# Event names used by issues that affect the overall ranking across all events of a race.
GENERAL_RANKINGS = ("general", "General Ranking")
