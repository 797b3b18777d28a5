"""Regex-based PII candidate extraction, with format and context features for each span.

Patterns are possessive or anchored at the start of a run, so matching takes linear time and cannot
overflow the stack, even on a million digits. Offsets are zero-based code points, end exclusive.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from strikelens.llm.columns import bind_once, prefix_scan

_CONTEXT_CHARS = 40

# English, German, French and Spanish keywords used to build the broad patterns.
_AT = "at|ät|arobase|arroba"
_DOT = "dot|punkt|point|punto"
_MONTH_STEMS = "jan|ene|f[eé][bv]|m[aä]r|a[pvb]r|ma[iy]|ju[nli]|aug|ao[uû]|ago|sep|o[ck]t|nov|d[eéi][cz]"
_PASSWORD_WORDS = (
    "password|passwd|passcode|passphrase|pwd|pin|passwort|kennwort|geheimzahl|mot de passe|mdp"
    "|contraseña|clave"
)
_NAME_PREFIXES = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)\.?|Miss|Herrn?|Frau|Monsieur|Madame|[Ss]eñora?"
    r"|[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es"
)
_ENGLISH_STREET_TYPES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Place|Way|Close"
    "|Terrace|Square|Crescent|Gardens|Highway|Parkway"
)
_GERMAN_STREET_TYPES = r"straße|strasse|str\.?|weg|platz|allee|gasse|damm|ufer|chaussee"
_FRENCH_STREET_TYPES = (
    r"rue|avenue|av\.|boulevard|bd|place|chemin|impasse|allée|quai|route|cours"
)
_SPANISH_STREET_TYPES = r"calle|c/|avenida|avda\.|av\.|plaza|paseo|camino|carrera|ronda"

_NAME_PATTERN = r"\p{Lu}[\p{L}'’-]{1,30}+"
_PLACE_PATTERN = rf"(?:(?:de|du|des|del|la|las|los) ){{0,2}}(?:[dl]['’])?{_NAME_PATTERN}(?: (?:de )?{_NAME_PATTERN}){{0,3}}"
_HOUSE_NUMBER_PATTERN = "[0-9]{1,5}[A-Za-z]?"
_DAY = r"[0-9]{1,2}(?:\.|st|nd|rd|th|er|º)?"
_MONTH = rf"(?iu:{_MONTH_STEMS})\p{{L}}{{0,7}}\.?"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of ``kind`` from leftmost non-overlapping ``pattern`` matches.

    ``trigger`` is a cheaper prefilter regex that must match for ``pattern`` to match. Strict
    generators validate each match with ``check``. Broad generators define a ``cue`` instead: a
    regex of context keywords that typically precede a match.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    cue: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether ``value`` has 12 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    def passes_luhn(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        check=lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", check=_is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
BROAD_GENERATORS = (
    CandidateGenerator(
        "email_like",
        rf"(?iu)(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++(?: (?:{_DOT}) \p{{L}}++){{0,2}}"
        rf"(?:@| @ | ?[\[({{](?:{_AT})[\])}}] ?| (?:{_AT}) )[\p{{L}}\p{{N}}-]++"
        rf"(?:(?:\.| ?[\[({{](?:{_DOT})[\])}}] ?| (?:{_DOT}) )[\p{{L}}\p{{N}}-]++)++",
        trigger=rf"[@\[({{]| (?i:(?:{_DOT}) |(?:{_AT}) [\w-]++\.\w)",
        cue="mail|contact|kontakt|write|reach|schreib|courriel|[ée]cri[rv]|correo|escr[ií]b",
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        trigger=":",
        cue=r"\bip|add?ress|host|client",
    ),
    CandidateGenerator(
        "card_like",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        cue="card|visa|amex|credit|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "phone_like",
        r"(?<![\w+-])(?<![0-9]\.)\(?\+?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}+(?![0-9])",
        cue=r"phone|\bt[eé]l(?:\b|[eé]f)|\btlf|mobil|m[oó]vil|\bcell?(?:\b|ular)|fax|whatsapp|\bsms"
        r"|\b(?:call|ring|text|dial|reach|contact)(?: (?:me|us|him|her|them|\w+ (?:on|at))\b|\W*\z)"
        r"|landline|my number|handy|\b(?:an)?ruf|erreich|festnetz|durchwahl|meine nummer"
        r"|appel[el]|joign|joindre|portable|\bfixe|contactez|mon numéro|ll[aá]m[ae]|mi número",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<!\w)(?:[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2}(?: ?[0-9]{2})?|[0-9]{2}(?: [0-9]{3}){3}"
        r"|[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{2}(?: [0-9]{2}){3} [A-D]"
        r"|[0-9]{2}\.?[0-9]{3}\.?[0-9]{3}-?[A-Z]|(?=[A-Z]{0,3}[0-9])[A-Z0-9]{8,12})(?!\w)",
        cue=r"ssn|social|insurance|tax id|passe?port|pasaporte|licen[cs]e|\bid (?:card|n)|identi"
        r"|steuer|ausweis|reisepass|versicherung|\b(?:nino?|nir|cni|dni|nie|nif|curp)\b|c[eé]dula",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        cue="iban|account|konto|compte|cuenta|transfer|überweis|virement",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        cue="token|key|secret|bearer|auth|schlüssel|geheim|jeton|clé|clave",
    ),
    CandidateGenerator(
        "password",
        r"""(?iu)(?<=[\s:="'«„“])"""
        rf"""(?<=(?<!\p{{L}})(?:{_PASSWORD_WORDS})"?(?: ?[:=] ?| (?:is|was|ist|lautet|est|es):? )"""
        r"""["'«„“]?)[^\s"'«»„“”]{3,63}[^\s"'«»„“”.,;]""",
        trigger=rf"(?i){_PASSWORD_WORDS}",
        cue=r"\b(?:my|our|his|her|mein|unser|mon|notre|mi)\b",
    ),
    CandidateGenerator(
        "birth_date",
        rf"(?<![\p{{L}}0-9])(?:(?<![0-9]\.)[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{2,4}}"
        rf"|(?:{_DAY}[ -](?:of |de )?{_MONTH}|{_MONTH} {_DAY}),?[ -](?:de )?[0-9]{{4}})(?![0-9])",
        cue=r"born|birth|\bd\.?o\.?b\b|geboren|geburt|\bgeb\.|naissance|\bnée? le|naci[mdó]|\bnací"
        r"|cumpleaños",
    ),
    CandidateGenerator(
        "address",
        rf"(?<![\p{{L}}0-9-])(?:{_HOUSE_NUMBER_PATTERN} (?:(?:{_NAME_PATTERN}|[NSEW]\.?|[0-9]{{1,3}}[a-z]{{2}}) ){{1,4}}"
        rf"(?:{_ENGLISH_STREET_TYPES})|\p{{Lu}}[\p{{L}}-]{{2,40}} ?(?i:{_GERMAN_STREET_TYPES}) {_HOUSE_NUMBER_PATTERN}"
        rf"|{_HOUSE_NUMBER_PATTERN}(?: bis| ter)?,? (?i:{_FRENCH_STREET_TYPES}) {_PLACE_PATTERN}"
        rf"|(?i:{_SPANISH_STREET_TYPES}) ?{_PLACE_PATTERN},? (?:n[º°o.]{{1,2}} ?)?{_HOUSE_NUMBER_PATTERN})(?![\p{{L}}0-9])",
        cue="live|add?ress|ship|deliver|resid|wohn|anschrift|habite|domicil|viv[eo]|direcci",
    ),
    CandidateGenerator(
        "name",
        rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_NAME_PREFIXES}) ){_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}}",
        trigger=rf" (?=\p{{Lu}})(?<=(?:{_NAME_PREFIXES}) )",
        cue="name|heiße|appelle|llamo|nombre",
    ),
)
PII_KINDS = [generator.kind for generator in (*STRICT_GENERATORS, *BROAD_GENERATORS)]

# Keywords that precede non-personal numbers and codes, such as order or serial numbers.
_NON_PII_CUE = (
    r"\b(?:order|invoice|serial|tracking|isbn|versi[oó]n|build|commit|sha[0-9]*\b|checksum|total"
    r"|price|r[eé]f(?:\b|[eé]ren)|part\b|released|updated|request|ticket|sku|model|produ[ck]?i?t"
    r"|bestell|rechnung|artikel|sendung|serien|auftrag|commande|factur|colis|s[eé]rie|pedido)"
)
# Currencies and units that follow a quantity.
_UNITS_PATTERN = (
    r"(?iu)^ ?(?:[€$£%]|(?:eur|euros?|usd|dollars?|km|kg|ms|[kmg]b|bytes|rows|people|times"
    r"|einwohner|menschen|habitante?s|personnes|personas)\b)"
)
# Count features: character classes, separators, words and character class transitions.
_COUNT_FEATURE_PATTERNS = (
    *("[0-9]", r"\p{Ll}", r"\p{Lu}", "[g-zG-Z]", r"[^\p{L}]"),
    *(" ", "-", r"\.", "/", ":", "_", r"[(\[{]", "@", rf" (?:{_DOT}) "),
    *(r"(?<![^/_-])\p{L}\p{Ll}{2,}+(?![^/_-])", r"\p{Ll}\p{Lu}|\p{L}[0-9]"),
)
# Shape features: email domain, phone trunk prefix, thousands separators, date and leading year.
_SHAPE_FEATURE_PATTERNS = (
    r"@.*\.\p{L}{2,}+\z",
    r"^\(?(?:\+|00?[1-9])",
    r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++\z",
    r"^(?:[0-9]{4}(?:[./-][0-9]{1,2}){2}|(?:[0-9]{1,2}[./-]){2}[0-9]{2,4})\z",
    r"^(?:19|20)[0-9]{2}\D",
)


def matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches in ``text`` as an array of span structs.

    Each span has ``kind``, ``start``, ``end``, ``value`` and the context ``before`` and ``after``
    it. The context never extends into an adjacent match of the same generator.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_span)

    def locate_matches(values: Column) -> Column:
        spans = bind_once(
            split(text, generator.pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(generator.pattern), 0), locate_matches
    )


def find_strict_spans(text: Column) -> Column:
    """Return the strict generators' matches that pass validation."""

    def find_valid_spans(generator: CandidateGenerator) -> Column:
        return F.filter(
            matches(text, generator), lambda span: generator.check(span["value"])
        )

    return _collect_triggered_spans(text, STRICT_GENERATORS, find_valid_spans)


def candidate_spans(text: Column) -> Column:
    """Return the broad generators' matches with ``cue_follows`` and ``cue_gap``; may overlap."""

    def find_candidates(generator: CandidateGenerator) -> Column:
        def add_cue_fields(span: Column) -> Column:
            annotated = span.withField(
                "cue_follows", span["after"].rlike(f"(?iu){generator.cue}")
            )
            return annotated.withField(
                "cue_gap", _chars_since_cue(generator.cue, span["before"])
            )

        return transform(matches(text, generator), add_cue_fields)

    return _collect_triggered_spans(text, BROAD_GENERATORS, find_candidates)


def _chars_since_cue(cue: str, before: Column) -> Column:
    """Count the characters after the last ``cue``, or return twice the context size if absent."""
    parts = split(before, f"(?iu){cue}")
    gap = length(element_at(parts, -1))
    return when(size(parts) > 1, gap).otherwise(2 * _CONTEXT_CHARS)


def _collect_triggered_spans(
    text: Column,
    generators: tuple[CandidateGenerator, ...],
    find_spans: Callable[[CandidateGenerator], Column],
) -> Column:
    """Concatenate the spans of all generators, evaluating each distinct trigger only once."""
    span_arrays = []
    for trigger in dict.fromkeys(generator.trigger for generator in generators):
        trigger_spans = [
            find_spans(generator)
            for generator in generators
            if generator.trigger == trigger
        ]
        span_arrays.append(
            when(text.rlike(trigger), concat(*trigger_spans)).otherwise(array())
        )
    return concat(*span_arrays)


def span_features(span: Column) -> Column:
    """Return a candidate's one-hot kind, format and context features as an array of doubles."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    kind_features = [span["kind"] == generator.kind for generator in BROAD_GENERATORS]
    format_features = [
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
        length(regexp_extract(value, "^[0-9]*", 0)),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        *(value.rlike(pattern) for pattern in _SHAPE_FEATURE_PATTERNS),
        is_card_number(value),
    ]
    non_pii_cue_gap = _chars_since_cue(_NON_PII_CUE, before)
    context_features = [
        span["cue_gap"] < non_pii_cue_gap,
        span["cue_gap"] > non_pii_cue_gap,
        span["cue_follows"],
        after.rlike(_UNITS_PATTERN),
        after.rlike(r"^\.[a-z][a-z0-9]{1,6}\b") | before.rlike(r"(?:://|www\.)\S*\z"),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"\w[./:-]?\z"),
        after.rlike(r"^[./:-]?\w"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in kind_features + format_features + context_features
        )
    )
