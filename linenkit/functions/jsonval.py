"""JSON parsing and JavaScript value semantics over Spark's VARIANT type.

Request bodies and stored documents are JSON text. ``parse_strict`` accepts
exactly one RFC 8259 value with optional space, tab, CR and LF around it;
repeated object keys keep their last value (the session must set
``spark.sql.variant.allowDuplicateKeys``). The other helpers read a variant
the way the site's JavaScript reads a parsed value: ``Number(x)``,
``String(x)``, truthiness and ``JSON.stringify``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linenkit.functions.text import col_, js_trim

NAN = float("nan")


def parse_strict(text) -> Column:
    """Parse text holding exactly one JSON value, else NULL.

    ``try_parse_json`` stops after the first complete value, so the text is
    parsed inside ``{"v":...}`` and inside ``[...]``: trailing text can close
    only one of the two, which rejects it without a hand-written parser. The
    value is read back from the object form, so each text is parsed twice.
    """
    t = col_(text)
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(in_object.isNotNull() & in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def json_type_of_text(text) -> Column:
    """JSON type of text that ``parse_strict`` accepted, from its first character."""
    first = F.regexp_extract(col_(text), "^[ \\t\\r\\n]*(.)", 1)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null").otherwise("number"))


def vtype(v) -> Column:
    """JSON type of a variant: object, array, string, number, boolean, null; NULL when absent."""
    v = col_(v)
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), "null")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .otherwise("number"))


def vfield(v, name: str) -> Column:
    """Object member ``name`` of a variant (NULL when absent or not an object)."""
    return F.try_variant_get(col_(v), _path(name), "variant")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def as_map(v) -> Column:
    """An object variant as ``map<string, variant>``; NULL for other types."""
    return F.try_variant_get(col_(v), "$", "map<string,variant>")


def as_array(v) -> Column:
    """An array variant as ``array<variant>``; NULL for other types."""
    return F.try_variant_get(col_(v), "$", "array<variant>")


# Text that JavaScript's Number() reads as a decimal number or an infinity.
_DECIMAL_TEXT = "^[+-]?((([0-9]+(\\.[0-9]*)?)|(\\.[0-9]+))([eE][+-]?[0-9]+)?|Infinity)$"
# Text that JavaScript's Number() reads as hexadecimal, octal or binary.
_RADIX_TEXT = "^0([xX][0-9a-fA-F]+|[oO][0-7]+|[bB][01]+)$"


def _radix_number(text: Column) -> Column:
    """The value of 0x, 0o and 0b text of any length, as a double."""
    marker = F.lower(F.substring(text, 2, 1))
    base = F.when(marker == "x", 16.0).when(marker == "o", 8.0).otherwise(2.0)
    digits = F.regexp_extract_all(F.lower(F.substring(text, 3, 1 << 30)), F.lit("[0-9a-f]"), F.lit(0))
    return F.aggregate(digits, F.lit(0.0), lambda total, digit: total * base + F.instr(F.lit("123456789abcdef"), digit))


def js_number_of_text(s) -> Column:
    """JavaScript ``Number(text)``: trims, reads decimal, exponent, 0x/0o/0b and Infinity forms."""
    t = js_trim(col_(s))
    return (F.when(t.isNull(), F.lit(NAN))
            .when(t == "", F.lit(0.0))
            .when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
            .when(t.rlike(_RADIX_TEXT), _radix_number(t))
            .otherwise(F.lit(NAN)))


def _scalar_number(v: Column, t: Column) -> Column:
    """Number() of a scalar variant whose type is ``t``; NaN for arrays and objects."""
    return (F.when(t.isNull(), F.lit(NAN))
            .when(t == "null", F.lit(0.0))
            .when(t == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
            .when(t == "number", F.try_variant_get(v, "$", "double"))
            .when(t == "string", js_number_of_text(F.try_variant_get(v, "$", "string")))
            .otherwise(F.lit(NAN)))


def js_number(v, t=None, text=None) -> Column:
    """JavaScript ``Number(x)`` of a variant (NaN for absent keys and objects).

    ``t`` is the value's type from ``vtype`` and ``text`` its ``js_string`` when already computed. An array
    reads as its text does (see ``js_string``), so ``[]`` is 0, ``[3]`` and ``[["3"]]``
    are 3, and an array of two or more elements is NaN.
    """
    v = col_(v)
    t = vtype(v) if t is None else col_(t)
    text = js_string(v, t) if text is None else col_(text)
    return F.when(t == "array", js_number_of_text(text)).otherwise(_scalar_number(v, t))


def is_finite(x) -> Column:
    x = col_(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def js_round(x) -> Column:
    """``Math.round``: halves go towards positive infinity; huge values pass through."""
    x = col_(x)
    return F.when(F.abs(x) >= F.lit(float(2 ** 52)), x).otherwise(F.floor(x + F.lit(0.5)).cast("double"))


def js_number_text(x) -> Column:
    """JavaScript ``String(number)``: shortest digits, plain between 1e-7 and 1e21."""
    x = col_(x)
    s = x.cast("string")
    neg = s.startswith("-")
    unsigned = F.regexp_replace(s, "^-", "")
    mant = F.substring_index(unsigned, "E", 1)
    exp = F.substring_index(unsigned, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, "\\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    nd = F.length(digits)
    plain = (F.when(exp >= 0,
                    F.when(nd <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - nd)))
                    .otherwise(F.concat(F.left(digits, exp + 1), F.lit("."), F.right(digits, nd - exp - 1))))
             .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)))
    sci = F.concat(F.regexp_replace(mant, "\\.0$", ""), F.lit("e"),
                   F.when(exp > 0, F.lit("+")).otherwise(F.lit("-")), F.abs(exp).cast("string"))
    exp_form = F.when((exp >= 21) | (exp <= -7), sci).otherwise(plain)
    body = F.when(unsigned.contains("E"), exp_form).otherwise(F.regexp_replace(unsigned, "\\.0$", ""))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(x == 0, F.lit("0"))
            .otherwise(F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)))


def _number_variant_text(v) -> Column:
    """JavaScript text of a number variant; exact integers keep all their digits."""
    raw = F.to_json(v)
    return F.when(raw.rlike("^-?[0-9]{1,15}$"), raw).otherwise(js_number_text(F.try_variant_get(v, "$", "double")))


def compact_json(text) -> Column:
    """Valid JSON text as ``JSON.stringify`` writes it, with object members in the order given.

    White space between tokens goes, numbers take their shortest form and only what has to be
    escaped stays so. A key repeated inside one object stays repeated.
    """
    # Valid JSON holds no raw control characters but white space, so two of them can stand for
    # escaped backslashes and quotes; every quote left then begins or ends a string.
    marked = F.replace(F.replace(col_(text), F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))

    def string(piece: Column) -> Column:
        sent = F.replace(F.replace(piece, F.lit("\x01"), F.lit("\\\\")), F.lit("\x02"), F.lit('\\"'))
        written = F.to_json(F.try_parse_json(F.concat(F.lit('"'), sent, F.lit('"'))))
        return F.when(piece.rlike("[\\x01\\x02\\\\]"), F.substring(written, F.lit(2), F.length(written) - 2)).otherwise(piece)

    def number(token: Column) -> Column:
        value = token.try_cast("double")
        return F.when(token.rlike("^-?[1-9][0-9]{0,14}$|^[^-0-9]"), token).when(is_finite(value), js_number_text(value)).otherwise("null")

    def between(piece: Column) -> Column:
        tokens = F.regexp_extract_all(F.translate(piece, " \t\r\n", ""), F.lit("[-0-9][-+.0-9eE]*|[^-0-9]+"), F.lit(0))
        return F.array_join(F.transform(tokens, number), "")

    pieces = F.transform(F.split(marked, '"'), lambda piece, i: F.when(i % 2 == 1, string(piece)).otherwise(between(piece)))
    return F.array_join(pieces, '"')


def member_text(text, name) -> Column:
    """The compact JSON text of an object's member ``name``, taken from the object's own text."""
    members = F.map_entries(F.from_json(col_(text), "map<string,string>"))
    return compact_json(F.try_element_at(F.filter(members, lambda m: m["key"] == name), F.lit(-1))["value"])


def _scalar_string(v: Column, t: Column) -> Column:
    return (F.when(t == "string", F.try_variant_get(v, "$", "string"))
            .when(t == "number", _number_variant_text(v))
            .when(t == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "true").otherwise("false"))
            .when(t == "null", F.lit("null"))
            .when(t == "object", F.lit("[object Object]")))


def _element_text(e: Column, depth: int = 3) -> Column:
    """Text of an array element inside ``String(array)``: null is '', nested arrays show their elements."""
    et = vtype(e)
    inner = (F.array_join(F.transform(as_array(e), lambda x: _element_text(x, depth - 1)), ",") if depth
             else F.regexp_replace(F.to_json(e), r'[\[\]"]', ""))
    return F.when(et.isNull() | (et == "null"), F.lit("")).when(et == "array", inner).otherwise(_scalar_string(e, et))


def js_string(v, t=None, absent: str | None = "undefined") -> Column:
    """JavaScript ``String(x)`` of a variant.

    Objects give ``[object Object]``; arrays join their elements' texts with
    commas, null elements giving ''. Arrays nested more than four deep show
    the JSON text of what is inside. ``absent`` is the text for a missing key.
    """
    v = col_(v)
    t = vtype(v) if t is None else col_(t)
    return (F.when(t.isNull(), F.lit(absent).cast("string"))
            .when(t == "array", F.array_join(F.transform(as_array(v), lambda e: _element_text(e)), ","))
            .otherwise(_scalar_string(v, t)))


def js_truthy(v, t=None) -> Column:
    """JavaScript truthiness of a variant: absent, null, false, 0 and '' are falsy."""
    v = col_(v)
    t = vtype(v) if t is None else col_(t)
    return (F.when(t.isNull() | (t == "null"), F.lit(False))
            .when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(t == "number", F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
            .when(t == "string", F.try_variant_get(v, "$", "string") != "")
            .otherwise(F.lit(True)))


def is_json_true(v, t=None) -> Column:
    """True only for the JSON boolean ``true`` (not the text "true" or 1)."""
    v = col_(v)
    t = vtype(v) if t is None else col_(t)
    return F.coalesce((t == "boolean") & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def with_fields(df, doc_col: str, fields: list[str], prefix: str = "f_"):
    """Extract object members once, then their JSON types once.

    Adds ``<prefix><name>`` (VARIANT, NULL when absent) and ``<prefix><name>_t``
    (its JSON type) for each field. Extracting in two projections keeps each
    variant lookup and type test evaluated once per row, however many
    expressions read them later.
    """
    from pyspark.sql import functions as G
    df = df.select("*", *[vfield(G.col(doc_col), f).alias(f"{prefix}{f}") for f in fields])
    return df.select("*", *[vtype(G.col(f"{prefix}{f}")).alias(f"{prefix}{f}_t") for f in fields])


def with_decoded_json(df, data_col: str = "data"):
    """Parse a stored JSON document, repairing double encoding once.

    Adds ``doc`` (VARIANT), ``doc_t`` (its JSON type), ``was_string`` and
    ``decoded_ok``. A document whose text is a JSON string is parsed once more,
    and only once, so a string inside it stays a string. ``decoded_ok`` is
    false when the text or the inner text does not parse.
    """
    from pyspark.sql import functions as G
    df = df.withColumn("_outer", parse_strict(G.col(data_col)))
    df = df.withColumn("_outer_t", vtype(G.col("_outer")))
    was_string = G.coalesce(G.col("_outer_t") == "string", G.lit(False))
    inner = parse_strict(G.try_variant_get(G.col("_outer"), "$", "string"))
    df = df.withColumn("was_string", was_string).withColumn(
        "doc", G.when(G.col("was_string"), inner).otherwise(G.col("_outer")))
    df = df.withColumn("decoded_ok", G.col("_outer").isNotNull() & (~G.col("was_string") | G.col("doc").isNotNull()))
    df = df.withColumn("doc_t", G.when(G.col("was_string"), vtype(G.col("doc"))).otherwise(G.col("_outer_t")))
    from linenkit.functions.scan import fence
    return fence(df.drop("_outer", "_outer_t"), ["doc", "doc_t", "was_string", "decoded_ok"])


def with_js_numbers(df, fields: dict):
    """Add JavaScript ``Number()`` of several variant columns, one small projection per step.

    ``fields`` maps an output name to ``(value_column, type_column)``. The
    same rules as ``js_number`` apply; splitting the work into steps keeps
    each generated method small enough to compile, which matters when many
    fields are read at once.
    """
    from pyspark.sql import functions as G
    types = {out: G.col(t) for out, (_, t) in fields.items()}
    df = df.select("*", *[js_trim(G.when(types[out] == "string", G.try_variant_get(v, "$", "string")).when(
        types[out] == "array", js_string(v, types[out]))).alias(f"_s_{out}") for out, (v, _) in fields.items()])
    cols = []
    for out in fields:
        v, t, s = fields[out][0], types[out], G.col(f"_s_{out}")
        text_number = (G.when(s == "", G.lit(0.0)).when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))
                       .when(s.rlike(_RADIX_TEXT), _radix_number(s)).otherwise(G.lit(NAN)))
        cols.append(G.when(t.isNull(), G.lit(NAN)).when(t == "null", G.lit(0.0))
                    .when(t == "boolean", G.when(G.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
                    .when(t == "number", G.try_variant_get(v, "$", "double"))
                    .when(t.isin("string", "array"), text_number).otherwise(G.lit(NAN)).alias(out))
    drop = [f"_s_{out}" for out in fields]
    return df.select("*", *cols).drop(*drop)
