"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, lower, when

LABELERS = ("regex", "checksum", "gazetteer", "context")

# Gazetteers, each written as a regex alternation.
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|web|yahoo"
_ROLE_MAILBOXES = "admin|info|noreply|postmaster|sales|support|webmaster"
_NON_ROUTABLE_PREFIXES = r"0\.|10\.|127\.|169\.254\.|192\.168\.|255\.|::|fe80:"
_CARD_ISSUER_PREFIXES = "34|35|37|4|51|52|53|54|55|6011|62|65"
_TOLL_FREE_PREFIXES = "800|833|844|855|866|877|888"
_IBAN_COUNTRY_CODES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AIza|AKIA|ASIA|ghp_|github_pat_|glpat-|sk-|sk_live_|xoxb-|xoxp-"
_PLACEHOLDERS = "changeme|example|placeholder|redacted|xxxx|your"
_STREET_TYPES = "Avenue|Boulevard|Court|Drive|Lane|Place|Road|Square|Street|Way"
_INSTITUTIONS = "Bank|Church|College|Company|Foundation|Hospital|Institute|License|Museum|School|University"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|"
    "Fatima|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Laura|Linda|Luis|Maria|María|Marie|"
    "Mary|Michael|Mohammed|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|William"
)

# (positive, negative) patterns for each PII kind. The negative pattern takes precedence.
_FORMAT_PATTERNS = {
    "email": (r"(\.|dot\W+)[A-Za-z]{2,}$", r"\.(gif|jpg|js|png|svg|[0-9]+)$"),
    "ip": (
        r"^[1-9][0-9]{1,2}(\.[0-9]{1,3}){3}$|^[23]\w{3}:",
        r"\.0[0-9]|\.[0-9]{4}|^\d\d?:\d\d:\d\d$",
    ),
    "card": (
        r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$|^\d{4}[ -]\d{6}[ -]\d{5}$",
        r"^(\d)\1{7}|^\d{1,3}[ -]|^.{24}",
    ),
    "phone": (
        r"^[+(]|^\d{3}-\d{3}-\d{4}$|^0\d([ .]\d\d){4}$",
        r"^\d\d[./-]\d\d[./-]\d{4}|^.{24}",
    ),
    "account": (
        r"^\d{3}-\d\d-\d{4}$|^\w{4}( \w{4}){3}",
        r"^(000|666|9\d\d)-|-00-|-0000$",
    ),
    "secret": (
        r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])",
        r"^[\p{Ll}.-]+$|^\p{Lu}[\p{Ll}.]+$|^[0-9-]{20,}$|^[$<{]",
    ),
    "address": (r"^[1-9][0-9]{0,2} \S+ \S*(St|Rd|Ave|straße|weg)$", "^0"),
}
_GAZETTEERS = {
    "email": (rf"\W({_MAIL_PROVIDERS})\W", rf"^({_ROLE_MAILBOXES})\b"),
    "ip": (None, f"^({_NON_ROUTABLE_PREFIXES})"),
    "card": (None, f"^(?!{_CARD_ISSUER_PREFIXES})"),
    "phone": (None, rf"^(\+1 )?[(0]?({_TOLL_FREE_PREFIXES})\b"),
    "account": (f"^({_IBAN_COUNTRY_CODES})", None),
    "secret": (f"^({_KEY_PREFIXES})", f"(?i){_PLACEHOLDERS}"),
    "name": (f"^({_GIVEN_NAMES}) ", f" ({_INSTITUTIONS}|{_STREET_TYPES})$"),
    "address": (rf" ({_STREET_TYPES})\b", None),
}
# Context keywords that appear shortly before a span, in English, German, French and Spanish.
_SERIAL_CUES = "invoice|isbn|order|serial|sku|tracking"
_CUES = {
    "email": ("contact|correo|courriel|e-?mail|write", "git|ssh"),
    "ip": ("address|adresse|client|host|ip|login", "release|section|version"),
    "card": ("card|carte|karte|mastercard|tarjeta|visa", _SERIAL_CUES),
    "phone": ("call|fax|mobile|phone|tel|telefon|teléfono|téléphone", _SERIAL_CUES),
    "account": ("account|compte|cuenta|iban|konto|security|ssn", _SERIAL_CUES),
    "secret": (
        "bearer|contraseña|key|passe|passwd|password|passwort|pwd|secret|token",
        "checksum|commit|hash|sha",
    ),
    "address": ("address|adresse|dirección|lives|ship|wohnt", "chapter|page"),
}
_NAME_CUES = (
    "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name is|prof|señor|señora|signed"
)
_CONTEXT_PATTERNS = {
    kind: tuple(
        rf"(?<!\p{{L}})({cues})\P{{L}}+(\p{{L}}+\P{{L}}+){{0,2}}$" for cues in pair
    )
    for kind, pair in _CUES.items()
} | {"name": (rf"(?<!\p{{L}})({_NAME_CUES})\W+$", r"(?<!\p{L})(lake|mount|saint)\W+$")}


def apply_labelers(span: Column) -> Column:
    """Return an array of the labelers' votes on a candidate span, in ``LABELERS`` order."""
    return array(
        _vote_by_pattern(span.kind, span.surface, _FORMAT_PATTERNS),
        when(span.checked, 1).when(~span.checked, -1).otherwise(0),
        _vote_by_pattern(span.kind, span.surface, _GAZETTEERS),
        _vote_by_pattern(span.kind, lower(span.before), _CONTEXT_PATTERNS),
    )


def _vote_by_pattern(
    kind: Column, text: Column, patterns: Mapping[str, tuple[str | None, ...]]
) -> Column:
    vote = when(kind.isNull(), 0)
    for kind_name, (positive_pattern, negative_pattern) in patterns.items():
        for pattern, label in ((negative_pattern, -1), (positive_pattern, 1)):
            if pattern:
                vote = vote.when((kind == kind_name) & text.rlike(pattern), label)
    return vote.otherwise(0)
