"""Extract store lists from JSON with an unknown schema, using only built-in Spark functions."""

from pyspark.sql import DataFrame

# JSON keys that may hold a locator's store list, in priority order.
LIST_KEYS = ("stores", "results", "locations", "hotels", "data", "result", "items")
FALLBACK_LIST_KEYS = ("result.stores", "result.results", "result.locations")

# JSON keys that locators use for each store field, in priority order.
TEXT_KEYS = {
    "country": ("country", "countryCode", "country_code", "countryName"),
    "city": ("city", "locality", "town"),
    "address": (
        "address",
        "streetAddress",
        "street",
        "addressLine1",
        "formattedAddress",
    ),
    "store_name": ("name", "storeName", "store_name", "title", "hotelName"),
}
COORDINATE_KEYS = {
    "latitude": ("latitude", "lat", "geo.lat"),
    "longitude": ("longitude", "lng", "lon", "geo.lng"),
}
STORE_FIELDS = (*TEXT_KEYS, *COORDINATE_KEYS)

_PLAIN_KEYS = [
    key
    for keys in (TEXT_KEYS | COORDINATE_KEYS).values()
    for key in keys
    if "." not in key
]
_ENTRY_SCHEMA = ", ".join(
    [*(f"{key} string" for key in _PLAIN_KEYS), "geo struct<lat: string, lng: string>"]
)
_NUMBER_PATTERN = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\s*\z"


def _list_at_path_expr(path: str) -> str:
    """Build SQL for the path and shape of the array at ``path``, or null. Non-objects are null in the shape."""
    shape_expr = f"try_variant_get(_document, '$[0]{path}', 'array<struct<_: int>>')"
    return f"if({shape_expr} IS NULL, NULL, named_struct('path', '${path}', 'shape', {shape_expr}))"


def _first_list_expr(keys: tuple[str, ...]) -> str:
    return f"coalesce({', '.join(_list_at_path_expr('.' + key) for key in keys)})"


def _first_text_expr(keys: tuple[str, ...]) -> str:
    return f"coalesce({', '.join(f'_store.{key}' for key in keys)})"


def _first_number_expr(keys: tuple[str, ...]) -> str:
    number_exprs = (
        f"if(_store.{key} RLIKE r'{_NUMBER_PATTERN}', double(_store.{key}), NULL)"
        for key in keys
    )
    return f"coalesce({', '.join(number_exprs)})"


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse the ``payload`` string column and add ``is_json``, true if the entire payload is valid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array with its own hash as the second element, a sentinel that the payload cannot forge.
    """
    sentinel_expr = "string(xxhash64(payload))"
    parsed = df.selectExpr(
        "*",
        f"try_parse_json(concat('[', payload, ',', {sentinel_expr}, ']')) AS _document",
    )
    return parsed.selectExpr(
        "*",
        f"try_variant_get(_document, '$[1]', 'string') <=> {sentinel_expr} AS is_json",
    )


def _with_store_list(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "*",
        f"coalesce({_list_at_path_expr('')}, {_first_list_expr(LIST_KEYS)}) AS _first",
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT is_json THEN NULL
                 WHEN size(_first.shape) > 0 THEN _first
                 ELSE {_first_list_expr(FALLBACK_LIST_KEYS)} END AS _list""",
    )


def count_stores(parsed: DataFrame, output_column: str) -> DataFrame:
    """Add the store list's length (0 if missing) and drop the input and output columns of ``parse_payloads``."""
    passthrough_columns = [
        column
        for column in parsed.columns
        if column not in ("payload", "_document", "is_json")
    ]
    return _with_store_list(parsed).selectExpr(
        *passthrough_columns,
        f"bigint(coalesce(array_size(_list.shape), 0)) AS {output_column}",
    )


def explode_store_lists(parsed: DataFrame, max_stores: int | None = None) -> DataFrame:
    """Explode the output of ``parse_payloads`` into one row per store, with a 1-based ``position``.

    A payload without stores produces one row with a null position. The parsed variant provides the
    exact shape, but values are read from the raw text because the variant would reorder the keys of
    nested objects. In text fields, numbers with a fraction or an exponent are formatted as doubles:
    ``10000000.5`` becomes ``1.00000005E7``. Integers are unchanged.
    """
    passthrough_columns = [
        column for column in parsed.columns if column not in ("payload", "_document")
    ]
    entries_expr = "arrays_zip(from_json(get_json_object(payload, _list.path), 'array<string>'), _list.shape)"
    if max_stores is not None:
        entries_expr = f"slice({entries_expr}, 1, {max_stores:d})"
    return (
        _with_store_list(parsed)
        .selectExpr(
            *passthrough_columns,
            f"posexplode_outer({entries_expr}) AS (_offset, _entry)",
        )
        .selectExpr(
            "*",
            f"from_json(if(_entry.shape IS NULL, NULL, _entry.`0`), '{_ENTRY_SCHEMA}') AS _store",
        )
        .selectExpr(
            *passthrough_columns,
            "_offset + 1 AS position",
            *(
                f"{_first_text_expr(keys)} AS {name}"
                for name, keys in TEXT_KEYS.items()
            ),
            *(
                f"{_first_number_expr(keys)} AS {name}"
                for name, keys in COORDINATE_KEYS.items()
            ),
        )
    )
