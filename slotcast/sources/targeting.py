"""Parse and validate the ad-insertion service's targeting configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

ATTRIBUTES = ("age", "price", "gender", "state", "city", "platform", "nccs")

_FIELD_TYPES = {
    "enabled": bool,
    "order": int,
    "defaultValue": str,
    "prefix": str,
    "acceptableValues": list,
    "metaData": dict,
}


@dataclass(frozen=True)
class TargetingRule:
    """Maps an attribute's values to groups and defines how a group is encoded in a delivery tag."""

    groups: Mapping[str, str]
    default: str
    prefix: str
    order: int


@dataclass(frozen=True)
class Targeting:
    """Targeting rules by attribute, and the codes of the enabled custom audiences."""

    rules: Mapping[str, TargetingRule]
    custom_codes: tuple[str, ...]

    @classmethod
    def parse(cls, documents: Mapping[str, str]) -> Targeting:
        """Parse one JSON document per attribute. Raise a descriptive ``ValueError`` if validation fails."""
        rules = {
            attribute: _parse_rule(_get_validated_document(documents, attribute))
            for attribute in ATTRIBUTES
        }
        codes = (
            _parse_custom_audience_codes(_get_validated_document(documents, "custom"))
            if "custom" in documents
            else ()
        )
        return cls(rules, codes)


def _get_validated_document(documents: Mapping[str, str], attribute: str) -> dict:
    if attribute not in documents:
        raise ValueError(f"The targeting configuration has no rule for {attribute}")
    try:
        document = json.loads(documents[attribute])
    except json.JSONDecodeError as error:
        raise ValueError(f"The targeting rule for {attribute} is not JSON") from error
    for name, expected_type in _FIELD_TYPES.items():
        if not isinstance(document, dict) or not isinstance(
            document.get(name), expected_type
        ):
            raise ValueError(
                f"The targeting rule for {attribute} needs {name} as {expected_type.__name__}"
            )
    return document


def _parse_rule(document: dict) -> TargetingRule:
    metadata_groups = {
        value: group
        for value, group in document["metaData"].items()
        if value != "type" and isinstance(group, str)
    }
    groups = (
        metadata_groups | {value: value for value in document["acceptableValues"]}
        if document["enabled"]
        else {}
    )
    return TargetingRule(
        groups, document["defaultValue"], document["prefix"], document["order"]
    )


def _parse_custom_audience_codes(document: dict) -> tuple[str, ...]:
    audiences = document["metaData"].get("customCohort", {}).values()
    try:
        codes = {
            f"C_{audience['groupNumber']}_{audience['priority']}"
            for audience in audiences
            if audience.get("enabled", True)
        }
    except KeyError as error:
        raise ValueError(
            f"A custom audience of the targeting configuration lacks {error}"
        ) from error
    return tuple(sorted(codes))
