"""Geocode one-line addresses by house number, falling back to street and then municipality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.coordinates import has_valid_coords, lon_lat
from doorplate.functions.release_ids import require_release_id
from doorplate.functions.text import normalize_blank, normalize_street_name
from doorplate.operators.joins import join_lookup
from doorplate.operators.medians import exact_medians
from doorplate.operators.report import drop_null_keys
from doorplate.operators.spreading import transform_by_key
from doorplate.operators.timeline import collect_release_ids
from doorplate.settings import max_task_rows
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import filter_releases

_PLACE_KEYS = ("codice_comune", "match_level", "text")
_REQUEST_KEYS = ("codice_comune", "position")
_PREFIX_KEYS = ("codice_comune", "stem")
_SALTED_PREFIX_KEYS = (*_PREFIX_KEYS, "piece")

# The first word of a street name, such as VIA, is not selective enough on its own.
_PREFIX_WORDS = 2


def address_line() -> Column:
    """Concatenate the street name, house number and suffix into one line."""
    return F.concat_ws(" ", "odonimo", "civico", "esponente")


def geocode(
    requests: DataFrame, addresses: DataFrame, release_id: str | None = None
) -> DataFrame:
    """Geocode requests against the given release, or the latest by default.

    Each request has a ``request_id``, ``codice_comune`` and ``line``. ``match_level`` is
    ``address`` for an exact match, ``street`` for the longest street name that prefixes the line,
    and otherwise ``municipality`` or ``none``. ``matches`` counts the matching georeferenced rows,
    and ``lon`` and ``lat`` are their medians. Matching ignores case and extra spaces.

    Each request is shuffled once and sorted with the gazetteer entries that share its prefix
    (its first words). Its match is the last applicable entry before it in sort order.
    """
    releases = (
        [require_release_id(release_id)]
        if release_id
        else collect_release_ids(addresses)[-1:]
    )
    gazetteer = materialize(_build_gazetteer(filter_releases(addresses, releases)))
    is_address = F.col("match_level") == "address"
    # Requests without a municipality all get the same result, so their lines can be discarded.
    line = normalize_street_name(
        normalize_blank(F.when(F.col("codice_comune").isNotNull(), F.col("line")))
    )
    request_entries = requests.select(
        "request_id", "codice_comune", line.alias("text")
    ).select(
        "request_id",
        "codice_comune",
        _text_prefix(),
        _range_start_key(),
        F.lit(True).alias("is_request"),
    )
    address_struct = F.struct(_range_start_key(), _match_struct()).alias("house")
    address_entries = gazetteer.filter(is_address).select(
        "codice_comune",
        _text_prefix(),
        _range_start_key(),
        F.lit(False).alias("is_request"),
        address_struct,
    )
    lines = request_entries.unionByName(address_entries, allowMissingColumns=True)
    entries = _salt_by_prefix(lines, gazetteer.filter(~is_address))
    return transform_by_key(
        entries, _SALTED_PREFIX_KEYS, _match_requests, _match_skewed_requests
    ).select(
        "request_id",
        F.coalesce("found.match_level", F.lit("none")).alias("match_level"),
        F.zeroifnull("found.matches").alias("matches"),
        "found.lon",
        "found.lat",
    )


def _build_gazetteer(addresses: DataFrame) -> DataFrame:
    """Compute the point count and median coordinates per address line, street and municipality."""
    levels = F.array(
        _place_struct("address", normalize_street_name(address_line())),
        _place_struct("street", normalize_street_name()),
        _place_struct("municipality", F.lit("")),
    )
    match_count = F.count("*").alias("matches")
    axes = ["lon", "lat"]

    def aggregate_points(points: DataFrame) -> DataFrame:
        return points.groupBy(*_PLACE_KEYS).agg(
            match_count, *(F.median(a).alias(a) for a in axes)
        )

    def aggregate_skewed_points(points: DataFrame) -> DataFrame:
        points = materialize(points)
        medians = exact_medians(points, _PLACE_KEYS, axes).toDF(*_PLACE_KEYS, *axes)
        return (
            points.groupBy(*_PLACE_KEYS)
            .agg(match_count)
            .join(medians, list(_PLACE_KEYS))
        )

    place_points = (
        drop_null_keys(addresses)
        .filter(has_valid_coords())
        .select("row_ord", "codice_comune", *lon_lat(), F.inline(levels))
        .filter((F.col("text") != "") | (F.col("match_level") == "municipality"))
    )
    return transform_by_key(
        place_points, _PLACE_KEYS, aggregate_points, aggregate_skewed_points
    )


def _salt_by_prefix(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Union the lines with the area boundaries and add the salt column ``piece``.

    Skewed prefixes are salted by a hash of the line, with boundaries replicated to every bucket.
    """
    required_buckets = F.ceil(
        4 * F.count("*") / max_task_rows(lines.sparkSession)
    ).alias("pieces")
    prefixes = materialize(lines.groupBy(*_PREFIX_KEYS).agg(required_buckets))
    skewed_prefixes = F.broadcast(prefixes.filter(F.col("pieces") > 1))
    boundaries = _area_boundaries(areas, prefixes).withColumn(
        "is_request", F.lit(False)
    )
    lines, boundaries = (
        df.join(skewed_prefixes, list(_PREFIX_KEYS), "left")
        for df in (lines, boundaries)
    )
    num_buckets = F.coalesce("pieces", F.lit(1))
    salted_lines = lines.withColumn(
        "piece", F.pmod(F.xxhash64("position"), num_buckets)
    )
    replicated_boundaries = boundaries.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_lines.unionByName(
        replicated_boundaries, allowMissingColumns=True
    ).drop("pieces")


def _area_boundaries(areas: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``area`` (street, or else municipality) that applies from each ``position`` on.

    Every prefix starts with a boundary. A street name longer than the prefix adds one at the start
    of its range and one at the end, where matching falls back to a shorter name.
    """
    text, words = F.col("text"), F.split("text", " ")
    # "!" sorts immediately after the space, so it gives the exclusive end of the range.
    range_end = F.concat(text, F.lit("!"))
    bounds = F.stack(
        F.lit(2), "start", text, range_end, _first_words(F.size(words) - 1)
    )
    long_names = areas.filter(F.size(words) > _PREFIX_WORDS).withColumn(
        "start", _range_start_key()
    )
    boundaries = prefixes.select(
        *_PREFIX_KEYS, F.lit("").alias("position"), F.col("stem").alias("text")
    ).union(
        long_names.select(
            "codice_comune", _text_prefix(), bounds.alias("position", "text")
        )
    )
    street_prefixes = F.transform(
        words, lambda _, i: _place_struct("street", _first_words(i + 1))
    )
    places_by_specificity = F.concat(
        F.array(_place_struct("municipality", F.lit(""))), street_prefixes
    )
    candidate = F.posexplode(places_by_specificity).alias("closeness", "place")
    candidates = boundaries.select("*", candidate).select(
        *_PREFIX_KEYS, "position", "closeness", "place.*"
    )
    return (
        join_lookup(
            candidates,
            areas,
            _PLACE_KEYS,
            spread_by=["stem", "position"],
            is_stored=True,
        )
        .groupBy(*_PREFIX_KEYS, "position")
        .agg(F.max_by(_match_struct(), "closeness").alias("area"))
    )


def _match_requests(entries: DataFrame) -> DataFrame:
    """Return the requests with ``found`` set to the exact address match, or else the area match."""
    running_window = Window.partitionBy(*_SALTED_PREFIX_KEYS).orderBy(
        "position", "is_request"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in ("house", "area")
    }
    exact_match = F.when(
        F.col("house.position") == F.col("position"), F.col("house.found")
    )
    return (
        entries.withColumns(forward_filled)
        .filter("is_request")
        .withColumn("found", F.coalesce(exact_match, "area"))
        .drop("stem", "piece", "is_request", "house", "area")
    )


def _match_skewed_requests(entries: DataFrame) -> DataFrame:
    """Deduplicate, match and join back lines with too many requests to sort in one task."""
    requests = entries.filter("is_request").select("request_id", *_REQUEST_KEYS)
    matches = _match_requests(entries.drop("request_id").distinct())
    return join_lookup(
        requests, matches, _REQUEST_KEYS, "left", spread_by=["request_id"]
    )


def _first_words(count: Column) -> Column:
    return F.call_function("substring_index", F.col("text"), F.lit(" "), count)


def _text_prefix() -> Column:
    return _first_words(F.lit(_PREFIX_WORDS)).alias("stem")


def _range_start_key() -> Column:
    """Return a key that sorts just before all strings with ``text`` as a whole-word prefix."""
    return F.concat("text", F.lit(" ")).alias("position")


def _match_struct() -> Column:
    return F.struct("match_level", "matches", "lon", "lat").alias("found")


def _place_struct(level: str, text: Column) -> Column:
    return F.struct(F.lit(level).alias("match_level"), text.alias("text"))
