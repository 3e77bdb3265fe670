"""Profile specifications: which attributes a profile has and where each comes from.

A `ProfileSpec` replaces hard-coded record classes. It names the key, and for every
attribute its output column, its field in direct events, its field in change-record
row images, its label in notifications and its type.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Attribute:
    column: str
    event_field: str
    cdc_field: str
    label: str
    kind: str  # "long", "double" or "text"

    @property
    def spark_type(self) -> str:
        return {"long": "bigint", "double": "double", "text": "string"}[self.kind]


@dataclass(frozen=True)
class ProfileSpec:
    key: str
    event_key: str
    cdc_key: str
    attributes: tuple[Attribute, ...]
    # Order in which notification labels are listed.
    label_order: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [a.column for a in self.attributes]

    def attribute(self, column: str) -> Attribute:
        return next(a for a in self.attributes if a.column == column)

    def in_label_order(self) -> list[Attribute]:
        rank = {label: i for i, label in enumerate(self.label_order)}
        return sorted(self.attributes, key=lambda a: rank[a.label])


# The eight car attributes in the order notifications list them.
CAR_LABEL_ORDER = (
    "Miles_per_Gallon",
    "Cylinders",
    "Displacement",
    "Horsepower",
    "Weight_in_lbs",
    "Acceleration",
    "Year",
    "Origin",
)

_CAR_TYPES = {
    "Miles_per_Gallon": "double",
    "Cylinders": "long",
    "Displacement": "double",
    "Horsepower": "long",
    "Weight_in_lbs": "long",
    "Acceleration": "double",
    "Year": "text",
    "Origin": "text",
}


def _car_attribute(label: str) -> Attribute:
    return Attribute(label.lower(), label, label.lower(), label, _CAR_TYPES[label])


# Every car attribute a direct event can carry.
CAR_WIDE = ProfileSpec("name", "Name", "name", tuple(_car_attribute(l) for l in CAR_LABEL_ORDER), CAR_LABEL_ORDER)

# The attributes the profile store keeps: horsepower and cylinders.
CAR = ProfileSpec(
    "name", "Name", "name", (_car_attribute("Horsepower"), _car_attribute("Cylinders")), CAR_LABEL_ORDER
)
