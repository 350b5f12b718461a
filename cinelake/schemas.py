"""Explicit schemas for every source and for the canonical ``titles`` table.

Nothing is inferred at read time: an inferred schema costs an extra pass over
the data and silently changes when a dump changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
F32 = T.FloatType()
TS = T.TimestampNTZType()
STRS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The dumps carry every field as text; ``\N`` is their spelling of "missing".
TITLE_BASICS = _struct(
    ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S), ("isAdult", S),
    ("startYear", S), ("endYear", S), ("runtimeMinutes", S), ("genres", S),
)
TITLE_RATINGS = _struct(("tconst", S), ("averageRating", D), ("numVotes", L))
NAME_BASICS = _struct(
    ("nconst", S), ("primaryName", S), ("birthYear", S), ("deathYear", S),
    ("primaryProfession", S), ("knownForTitles", S),
)
TITLE_PRINCIPALS = _struct(
    ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S), ("characters", S),
)
ENRICHMENT = _struct(
    ("tconst", S), ("originalLanguage", S), ("originCountry", STRS), ("Budget", L), ("Revenue", L),
    ("TMDBVotes", L), ("TMDBRating", F32),
)
FIND_RESPONSES = _struct(
    ("response_id", L), ("tconst", S), ("http_status", I), ("fetched_at", TS), ("landed_at", TS), ("body", S),
)
DETAIL_RESPONSES = _struct(
    ("response_id", L), ("tconst", S), ("kind", S), ("remote_id", L), ("http_status", I),
    ("fetched_at", TS), ("landed_at", TS), ("body", S),
)
CODES = _struct(("code", S), ("name", S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "panel_ratings": TITLE_RATINGS,
    "name_basics": NAME_BASICS,
    "title_principals": TITLE_PRINCIPALS,
    "enrichment": ENRICHMENT,
    "find_responses": FIND_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "countries": CODES,
    "languages": CODES,
}

# JSON bodies of the landed enrichment answers. Only the fields the jobs use are
# declared; everything else in a body is ignored by the parser.
FIND_BODY = T.StructType([
    T.StructField("movie_results", T.ArrayType(_struct(("id", L)))),
    T.StructField("tv_results", T.ArrayType(_struct(("id", L)))),
    T.StructField("tv_episode_results", T.ArrayType(_struct(
        ("id", L), ("show_id", L), ("season_number", L), ("episode_number", L)))),
])
DETAIL_BODY = _struct(
    ("original_language", S), ("origin_country", STRS), ("budget", L), ("revenue", L),
    ("vote_count", L), ("vote_average", D),
)

# People list columns of ``titles`` and the credit category each one collects.
ROLE_CATEGORIES: list[tuple[str, str]] = [
    ("Directors", "director"),
    ("Writers", "writer"),
    ("Actors", "actor"),
    ("Actresses", "actress"),
    ("Cinematographers", "cinematographer"),
    ("Composers", "composer"),
]
ROLES = [r for r, _ in ROLE_CATEGORIES]

# The canonical wide table, in column order.
TITLES_COLUMNS: list[tuple[str, str]] = [
    ("tconst", "string"), ("Link", "string"), ("PrimaryTitle", "string"), ("OriginalTitle", "string"),
    ("OriginalLanguage", "string"), ("OriginCountry", "array<string>"), ("Type", "string"),
    ("StartYear", "int"), ("EndYear", "int"), ("Genres", "array<string>"), ("Runtime", "int"),
    ("Budget", "double"), ("Revenue", "double"), ("Adult", "int"), ("IMDBRating", "double"),
    ("IMDBVotes", "bigint"), ("TMDBRating", "double"), ("TMDBVotes", "bigint"),
    ("Directors", "array<string>"), ("Writers", "array<string>"), ("Actors", "array<string>"),
    ("Actresses", "array<string>"), ("Cinematographers", "array<string>"), ("Composers", "array<string>"),
]

# Raw title types of the catalogue dump and the display type each maps to.
TYPE_MAP: dict[str, str] = {
    "movie": "Movies",
    "tvMovie": "Movies",
    "tvSeries": "Series",
    "tvMiniSeries": "Series",
    "short": "Shorts",
    "tvShort": "Shorts",
    "tvEpisode": "Episodes",
    "videoGame": "Games",
}
# Raw types left out on purpose (not part of the catalogue's five display types).
EXCLUDED_TYPES = ["video", "tvSpecial"]
DISPLAY_TYPES = ["Movies", "Series", "Episodes", "Games", "Shorts"]
