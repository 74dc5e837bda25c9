"""Flattening raw documents into the six typed tables.

matches  <- season match lists      events <- per-match event lists
shots    <- Shot events with a shot payload
passes   <- Pass events with a pass payload
lineups  <- per-match lineups       players <- first sighting of each player in events

All of them read the current content of each file (see `touchline.sources.documents`),
leave out elements that lack a field the flattening requires, turn empty text into
NULL and keep all other text exactly as decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import schemas as S
from touchline.functions.expressions import text
from touchline.sources.documents import (
    parse_event_docs,
    parse_lineup_docs,
    parse_match_docs,
    resolve_current,
)

# --------------------------------------------------------------------------- events


def _j() -> Column:
    return F.col("j")


def _event_type() -> Column:
    return text(_j().type.getField("name"))


def _payload_outcome() -> Column:
    """Outcome name of the payload whose key is the event's own type name.

    The key is the type name lower-cased with spaces turned into "_". Only that payload
    counts, and only when both it and its `outcome` are objects. Payload keys of the
    known event types come out of the single parse; any other type falls back to a
    JSON path lookup on the document.
    """
    key = F.replace(F.lower(_j().type.getField("name")), F.lit(" "), F.lit("_"))
    branches = F.when(key == "shot", _j().shot.outcome.getField("name")).when(
        key == "pass", _j()["pass"].outcome.getField("name"))
    for k in S.PAYLOAD_KEYS:
        branches = branches.when(key == k, _j()[k].outcome.getField("name"))
    path = F.concat(F.lit("$['"), key, F.lit("'].outcome.name"))
    fallback = F.when(~key.contains("'"), F.call_function("get_json_object", F.col("doc"), path))
    return text(branches.otherwise(fallback))


def _has_id() -> Column:
    """The element carries an `id` key (a JSON null id is present, not missing)."""
    keys = F.from_json(F.col("doc"), "map<string,string>")
    return F.when(_j().id.isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.map_contains_key(keys, F.lit("id")), F.lit(False)))


_COMMON = {
    "event_id": lambda: text(_j().id),
    "team": lambda: text(_j().team.getField("name")),
    "player_id": lambda: _j().player.id,
    "player_name": lambda: text(_j().player.getField("name")),
    "minute": lambda: _j().minute,
    "location_x": lambda: F.get(_j().location, 0),
    "location_y": lambda: F.get(_j().location, 1),
}


def _common_event_columns(only=None) -> dict[str, Column]:
    return {k: f() for k, f in _COMMON.items() if only is None or k in only}


def event_columns() -> dict[str, Column]:
    """Every column of the events table, computed from the parsed document."""
    c = _common_event_columns()
    return {
        "event_id": c["event_id"],
        "index": _j()["index"],
        "period": _j().period,
        "timestamp": text(_j()["timestamp"]),
        "minute": c["minute"],
        "second": _j().second,
        "event_type": _event_type(),
        "team": c["team"],
        "player_id": c["player_id"],
        "player_name": c["player_name"],
        "location_x": c["location_x"],
        "location_y": c["location_y"],
        "outcome": _payload_outcome(),
    }


_SHOT = {
    "xg": lambda: _j().shot.statsbomb_xg,
    "shot_outcome": lambda: text(_j().shot.outcome.getField("name")),
    "shot_technique": lambda: text(_j().shot.technique.getField("name")),
    "shot_body_part": lambda: text(_j().shot.body_part.getField("name")),
}

_PASS = {
    "pass_length": lambda: _j()["pass"].length,
    "pass_angle": lambda: _j()["pass"].angle,
    "pass_recipient": lambda: text(_j()["pass"].recipient.getField("name")),
    "pass_outcome": lambda: text(_j()["pass"].outcome.getField("name")),
    "pass_through_ball": lambda: F.coalesce(_j()["pass"].technique.getField("name") == "Through Ball", F.lit(False)),
    "pass_switch": lambda: F.coalesce(_j()["pass"].switch, F.lit(False)),
}


def shot_columns(only=None) -> dict[str, Column]:
    """Columns of the shots table (or only those named in `only`), in table order."""
    common = _common_event_columns(
        [k for k in ("event_id", "team", "player_id", "player_name", "minute", "location_x", "location_y")
         if only is None or k in only])
    return {**common, **{k: f() for k, f in _SHOT.items() if only is None or k in only}}


def pass_columns(only=None) -> dict[str, Column]:
    """Columns of the passes table (or only those named in `only`), in table order."""
    common = _common_event_columns(
        [k for k in ("event_id", "team", "player_id", "player_name", "minute") if only is None or k in only])
    return {**common, **{k: f() for k, f in _PASS.items() if only is None or k in only}}


def is_shot() -> Column:
    """A Shot event (exact, case-sensitive type name) that carries a shot payload."""
    return (_j().type.getField("name") == "Shot") & _j().shot.isNotNull()


def is_pass() -> Column:
    return (_j().type.getField("name") == "Pass") & _j()["pass"].isNotNull()


SHOT_NAMES = {"xg", "shot_outcome", "shot_technique", "shot_body_part", "_is_shot"}
PASS_NAMES = {"pass_length", "pass_angle", "pass_recipient", "pass_outcome", "pass_through_ball", "pass_switch",
              "_is_pass"}


def payloads_for(names, needs=()) -> set[str]:
    """The payload objects to parse for these output columns (plus any the filter needs)."""
    out = set(needs)
    names = set(names)
    if names & SHOT_NAMES:
        out.add("shot")
    if names & PASS_NAMES:
        out.add("pass")
    if "outcome" in names:
        out.add("outcomes")
    return out


def current_events(event_docs: DataFrame, columns: dict[str, Column], keep: Column | None = None,
                   needs=()) -> DataFrame:
    """Selected columns of the current event elements that carry an id, partitioned by match.

    With `keep`, only matching elements come back and the others never cross the
    network (see `resolve_current`). Only the payloads the columns read are parsed;
    `needs` names payloads the `keep` filter reads beyond them ("shot" or "pass").
    """
    parsed = parse_event_docs(event_docs, payloads_for(columns, needs))
    cols = [c.alias(n) for n, c in columns.items()]
    if keep is None:
        rows = resolve_current(parsed, ["match_id"], [*cols, _has_id().alias("_has_id")])
        return rows.where("_has_id").select("match_id", *columns)
    rows = resolve_current(parsed, ["match_id"], cols, keep=keep & _has_id())
    return rows.select("match_id", *columns)


def flatten_events(event_docs: DataFrame) -> DataFrame:
    """The events table: one row per current event element with an id."""
    return current_events(event_docs, event_columns()).select(*S.EVENTS.fieldNames())


def extract_shots(event_docs: DataFrame) -> DataFrame:
    """The shots table: Shot events carrying a shot payload (an empty one counts)."""
    return current_events(event_docs, shot_columns(), keep=is_shot(), needs=("shot",)).select(
        *S.SHOTS.fieldNames())


def extract_passes(event_docs: DataFrame) -> DataFrame:
    """The passes table: Pass events carrying a pass payload (an empty one counts)."""
    return current_events(event_docs, pass_columns(), keep=is_pass(), needs=("pass",)).select(
        *S.PASSES.fieldNames())


def events_of_type(event_docs: DataFrame, event_type: str = "Pressure") -> DataFrame:
    """Events of one type, compared exactly; NULL types never match."""
    cols = {k: v for k, v in event_columns().items()
            if k in ("event_id", "index", "period", "minute", "team", "player_id")}
    rows = current_events(event_docs, cols, keep=_j().type.getField("name") == F.lit(event_type))
    return rows.select("event_id", "match_id", "index", "period", "minute", "team", "player_id")


def event_details(event_docs: DataFrame) -> DataFrame:
    """Every event with its shot and pass details beside it, NULL where it has none.

    The details come from the same parse of the same element, so the join of the
    events, shots and passes tables on event_id collapses into one projection: no
    event is dropped or repeated, and no second shuffle is needed.
    """
    base = event_columns()
    shot = shot_columns()
    pas = pass_columns()
    cols = {
        **{k: base[k] for k in ("event_id", "index", "event_type", "team", "player_id", "location_x", "location_y")},
        "xg": F.when(is_shot(), shot["xg"]),
        "shot_outcome": F.when(is_shot(), shot["shot_outcome"]),
        "pass_length": F.when(is_pass(), pas["pass_length"]),
        "pass_recipient": F.when(is_pass(), pas["pass_recipient"]),
        "pass_outcome": F.when(is_pass(), pas["pass_outcome"]),
    }
    rows = current_events(event_docs, cols, needs=("shot", "pass"))
    return rows.select("event_id", "match_id", "index", "event_type", "team", "player_id", "location_x",
                       "location_y", "xg", "shot_outcome", "pass_length", "pass_recipient", "pass_outcome")


def extract_players(events: DataFrame) -> DataFrame:
    """The players table from the events table: name and team of each id's first event.

    First means lowest match_id, then index with NULL last, then event_id. A partial
    aggregate keyed by player id, so a player with many events costs no more than one
    row per map task before the exchange.
    """
    order = F.struct(F.col("match_id"), F.col("index").isNull(), F.col("index"), F.col("event_id"))
    return (
        events.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.min_by(F.struct("player_name", "team"), order).alias("first"))
        .select("player_id", "first.player_name", "first.team")
    )


# --------------------------------------------------------------------------- matches


def _m() -> Column:
    return F.col("m")


def _nested_has(obj_text: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(F.from_json(obj_text, "map<string,string>"), F.lit(key)), F.lit(False))


def match_required_fields() -> dict[str, Column]:
    """Presence test per required field of a match element (True when present)."""
    top = {k: F.coalesce(F.map_contains_key(_m(), F.lit(k)), F.lit(False))
           for k in ("match_id", "match_date", "home_score", "away_score")}
    nested = {
        f"{parent}.{child}": _nested_has(_m()[parent], child)
        for parent, child in (
            ("home_team", "home_team_name"),
            ("away_team", "away_team_name"),
            ("competition", "competition_name"),
            ("season", "season_name"),
        )
    }
    return {**top, **nested}


def match_columns() -> dict[str, Column]:
    return {
        "match_id": _j().match_id,
        "match_date": _j().match_date.try_cast("date"),
        "home_team": text(_j().home_team.home_team_name),
        "away_team": text(_j().away_team.away_team_name),
        "home_score": _j().home_score,
        "away_score": _j().away_score,
        "competition": text(_j().competition.competition_name),
        "season": text(_j().season.season_name),
    }


def _all_present(checks: dict[str, Column]) -> Column:
    out = F.lit(True)
    for c in checks.values():
        out = out & c
    return out


def current_matches(match_docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Selected columns of the current match elements that have every required field."""
    parsed = parse_match_docs(match_docs)
    cols = [c.alias(n) for n, c in columns.items()]
    rows = resolve_current(parsed, ["file_name"], [*cols, _all_present(match_required_fields()).alias("_ok")])
    return rows.where("_ok").drop("_ok")


def flatten_matches(match_docs: DataFrame) -> DataFrame:
    """The matches table: one row per current, complete match element."""
    return current_matches(match_docs, match_columns()).select(*S.MATCHES.fieldNames())


# --------------------------------------------------------------------------- lineups


def _entries() -> Column:
    """Entries of a lineup element as structs, with flags for the presence of the required keys."""
    raw = F.from_json(_m()["lineup"], "array<map<string,string>>")

    def entry(e):
        positions = F.from_json(e["positions"], "array<map<string,string>>")
        return F.struct(
            F.coalesce(F.map_contains_key(e, F.lit("player_id")), F.lit(False)).alias("has_id"),
            F.coalesce(F.map_contains_key(e, F.lit("player_name")), F.lit(False)).alias("has_name"),
            e["player_id"].try_cast("decimal(38,0)").cast("bigint").alias("player_id"),
            text(e["player_name"]).alias("player_name"),
            e["jersey_number"].try_cast("decimal(38,0)").cast("int").alias("jersey_number"),
            text(F.get(positions, 0)["position"]).alias("position"),
        )

    return F.transform(raw, entry)


def flatten_lineups(lineup_docs: DataFrame) -> DataFrame:
    """The lineups table: one row per match and listed player, used or not.

    A team element without team_name gives no rows, nor does a null lineup; an entry
    without player_id or player_name is left out on its own.
    """
    parsed = parse_lineup_docs(lineup_docs)
    rows = resolve_current(
        parsed, ["match_id"],
        [F.map_contains_key(_m(), F.lit("team_name")).alias("_has_team"),
         text(_m()["team_name"]).alias("team"),
         _entries().alias("_entries")],
    )
    return (
        rows.where("_has_team")
        .select("match_id", "team", F.inline("_entries"))
        .where(F.col("has_id") & F.col("has_name"))
        .select("match_id", "team", "player_id", "player_name", "jersey_number", "position")
    )


# --------------------------------------------------------------------------- required fields

def required_field_violations(match_docs: DataFrame, event_docs: DataFrame, lineup_docs: DataFrame) -> DataFrame:
    """Current elements lacking a field the flattening requires, one row per field.

    Required: in match elements the eight match fields; in event elements `id`; in
    lineup elements `team_name`, and `player_id` and `player_name` in each entry of a
    non-null lineup list. A key present with JSON null is not missing.
    """
    checks = match_required_fields()
    m_rows = resolve_current(
        parse_match_docs(match_docs), ["file_name"],
        [F.array(*[F.when(~c, F.lit(n)) for n, c in checks.items()]).alias("_missing")],
    )
    matches = m_rows.select("file_name", "element", F.explode("_missing").alias("field"))

    e_rows = resolve_current(parse_event_docs(event_docs, set()), ["match_id"], [], keep=~_has_id())
    events = e_rows.select("file_name", "element", F.lit("id").alias("field"))

    l_rows = resolve_current(
        parse_lineup_docs(lineup_docs), ["match_id"],
        [F.map_contains_key(_m(), F.lit("team_name")).alias("_has_team"), _entries().alias("_entries")],
    )
    team = l_rows.where(~F.col("_has_team")).select("file_name", "element", F.lit("team_name").alias("field"))
    per_entry = l_rows.select("file_name", "element", F.inline("_entries")).select(
        "file_name", "element",
        F.explode(F.array(
            F.when(~F.col("has_id"), F.lit("lineup.player_id")),
            F.when(~F.col("has_name"), F.lit("lineup.player_name")),
        )).alias("field"),
    )
    out = matches.unionByName(events).unionByName(team).unionByName(per_entry.distinct())
    return out.where(F.col("field").isNotNull()).select(
        "file_name", F.col("element").cast("int"),
        F.split("file_name", "/").getItem(0).alias("kind"), "field")
