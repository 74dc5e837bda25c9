"""Declared schemas: the raw JSON documents as they are parsed, and the six flat tables.

Nothing is inferred. Raw documents are parsed with `from_json` against these struct
types; fields the flat tables do not need are not declared, so the parser skips them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NUM = DecimalType(38, 18)
CORRUPT = "_corrupt"

NAMED = StructType([StructField("name", StringType())])

# Event type names of the open event-data format. The payload of an event sits under
# a key made from its type name, lower-cased with spaces turned into "_"; these are
# the names whose payload key is declared up front, so the outcome of their payload
# comes out of the single parse of the document.
EVENT_TYPE_NAMES = [
    "Pass", "Ball Receipt*", "Carry", "Pressure", "Ball Recovery", "Duel", "Clearance",
    "Block", "Miscontrol", "Dribble", "Shot", "Foul Won", "Foul Committed", "Dispossessed",
    "Goal Keeper", "Dribbled Past", "Interception", "Half Start", "Shield", "Half End",
    "Injury Stoppage", "50/50", "Offside", "Starting XI", "Error", "Bad Behaviour",
    "Referee Ball-Drop", "Substitution", "Tactical Shift", "Player On", "Player Off",
    "Own Goal For", "Own Goal Against", "Camera On", "Camera off",
]


def payload_key(type_name: str) -> str:
    """The payload key an event of this type carries its details under."""
    return type_name.lower().replace(" ", "_")


SHOT_PAYLOAD = StructType([
    StructField("statsbomb_xg", NUM),
    StructField("outcome", NAMED),
    StructField("technique", NAMED),
    StructField("body_part", NAMED),
])

PASS_PAYLOAD = StructType([
    StructField("length", NUM),
    StructField("angle", NUM),
    StructField("recipient", NAMED),
    StructField("outcome", NAMED),
    StructField("technique", NAMED),
    StructField("switch", BooleanType()),
])

OUTCOME_PAYLOAD = StructType([StructField("outcome", NAMED)])

END_LOCATION = StructField("end_location", ArrayType(NUM))

PAYLOAD_KEYS = sorted({payload_key(t) for t in EVENT_TYPE_NAMES} - {"shot", "pass"})

EVENT_CORE = [
        StructField("id", StringType()),
        StructField("index", IntegerType()),
        StructField("period", IntegerType()),
        StructField("timestamp", StringType()),
        StructField("minute", IntegerType()),
        StructField("second", IntegerType()),
        StructField("type", NAMED),
        StructField("team", NAMED),
        StructField("player", StructType([StructField("id", LongType()), StructField("name", StringType())])),
        StructField("location", ArrayType(NUM)),
]


def event_doc_schema(payloads: frozenset[str] | set[str] = frozenset({"shot", "pass", "outcomes"})) -> StructType:
    """The parse schema of an event element, with only the payloads a query reads.

    `payloads` may hold "shot", "pass" and "outcomes" (the payload objects of every
    other event type, for the events table's outcome column); also "ends" (where passes
    and carries end), "links" (ids of related events) and "possession" (its number and
    team). Fields left out are skipped by the parser, which makes the parse cheaper.
    """
    fields = list(EVENT_CORE)
    ends = [END_LOCATION] if "ends" in payloads else []
    if "links" in payloads:
        fields.append(StructField("related_events", ArrayType(StringType())))
    if "possession" in payloads:
        fields += [StructField("possession", LongType()), StructField("possession_team", NAMED)]
    if "shot" in payloads or "outcomes" in payloads:
        fields.append(StructField("shot", SHOT_PAYLOAD))
    if payloads & {"pass", "outcomes", "ends"}:
        fields.append(StructField("pass", StructType([*PASS_PAYLOAD, *ends])))
    if "outcomes" in payloads or ends:
        keys = PAYLOAD_KEYS if "outcomes" in payloads else ["carry"]
        fields += [StructField(k, StructType([*OUTCOME_PAYLOAD, *(ends if k == "carry" else [])])) for k in keys]
    return StructType(fields + [StructField(CORRUPT, StringType())])


EVENT_DOC = event_doc_schema()

MATCH_DOC = StructType([
    StructField("match_id", LongType()),
    StructField("match_date", StringType()),
    StructField("home_score", IntegerType()),
    StructField("away_score", IntegerType()),
    StructField("home_team", StructType([StructField("home_team_name", StringType())])),
    StructField("away_team", StructType([StructField("away_team_name", StringType())])),
    StructField("competition", StructType([StructField("competition_name", StringType())])),
    StructField("season", StructType([StructField("season_name", StringType())])),
    StructField(CORRUPT, StringType()),
])

LINEUP_ENTRY = "map<string,string>"

# Raw document tables: one row per JSON array element per landing of a file.
DOC_COLUMNS = ["file_name", "landed_at", "element", "doc"]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


MATCHES = _schema(
    ("match_id", LongType()), ("match_date", DateType()), ("home_team", StringType()),
    ("away_team", StringType()), ("home_score", IntegerType()), ("away_score", IntegerType()),
    ("competition", StringType()), ("season", StringType()),
)
PLAYERS = _schema(("player_id", LongType()), ("player_name", StringType()), ("team", StringType()))
EVENTS = _schema(
    ("event_id", StringType()), ("match_id", LongType()), ("index", IntegerType()),
    ("period", IntegerType()), ("timestamp", StringType()), ("minute", IntegerType()),
    ("second", IntegerType()), ("event_type", StringType()), ("team", StringType()),
    ("player_id", LongType()), ("player_name", StringType()), ("location_x", NUM),
    ("location_y", NUM), ("outcome", StringType()),
)
SHOTS = _schema(
    ("event_id", StringType()), ("match_id", LongType()), ("team", StringType()),
    ("player_id", LongType()), ("player_name", StringType()), ("minute", IntegerType()),
    ("location_x", NUM), ("location_y", NUM), ("xg", NUM), ("shot_outcome", StringType()),
    ("shot_technique", StringType()), ("shot_body_part", StringType()),
)
PASSES = _schema(
    ("event_id", StringType()), ("match_id", LongType()), ("team", StringType()),
    ("player_id", LongType()), ("player_name", StringType()), ("minute", IntegerType()),
    ("pass_length", NUM), ("pass_angle", NUM), ("pass_recipient", StringType()),
    ("pass_outcome", StringType()), ("pass_through_ball", BooleanType()),
    ("pass_switch", BooleanType()),
)
LINEUPS = _schema(
    ("match_id", LongType()), ("team", StringType()), ("player_id", LongType()),
    ("player_name", StringType()), ("jersey_number", IntegerType()), ("position", StringType()),
)

FLAT_TABLES = {
    "matches": MATCHES,
    "players": PLAYERS,
    "events": EVENTS,
    "shots": SHOTS,
    "passes": PASSES,
    "lineups": LINEUPS,
}

TABLE_COMMENTS = {
    "matches": "Matches of the current season match lists, with teams, score, competition and season",
    "players": "Players seen in events, with the name and team of their first event",
    "events": "Events of all matches, each with the outcome of its own type",
    "shots": "Shot events with expected goals, outcome, technique and body part",
    "passes": "Pass events with length, angle, recipient and outcome",
    "lineups": "Players listed for each match, with jersey number and first position",
}

# Primary keys of the flat tables, and the references between them.
PRIMARY_KEYS = {
    "matches": ["match_id"],
    "players": ["player_id"],
    "events": ["event_id"],
    "shots": ["event_id"],
    "passes": ["event_id"],
    "lineups": ["match_id", "player_id"],
}
FOREIGN_KEYS = [
    ("events", "match_id", "matches", "match_id"),
    ("shots", "match_id", "matches", "match_id"),
    ("passes", "match_id", "matches", "match_id"),
    ("lineups", "match_id", "matches", "match_id"),
    ("shots", "event_id", "events", "event_id"),
    ("passes", "event_id", "events", "event_id"),
]

COMPETITIONS = _schema(
    ("competition_id", LongType()), ("season_id", LongType()), ("country_name", StringType()),
    ("competition_name", StringType()), ("competition_gender", StringType()),
    ("competition_youth", BooleanType()), ("competition_international", BooleanType()),
    ("season_name", StringType()), ("match_updated", TimestampType()),
    ("match_available", TimestampType()),
)
