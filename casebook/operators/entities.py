"""Entity models that define how a wide table splits into typed, related tables."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from casebook.functions.sql import quoted
from casebook.sources.catalog import Database

# Attribute types supported in a model document.
ATTRIBUTE_TYPES = {"string": StringType(), "date": DateType(), "int": IntegerType()}

# File formats do not enforce primary keys, so the catalog records them as column comments.
PRIMARY_KEY_COMMENT = "primary key"

_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]+")


class InvalidModelError(ValueError):
    """Raised when a model document cannot be converted to table schemas."""


@dataclass(frozen=True)
class Relationship:
    """A declared relationship between two entities, with cardinality `1:1` or `1:N`."""

    parent: str
    child: str
    cardinality: str


@dataclass(frozen=True)
class EntityModel:
    """Entity schemas keyed by table name, and the relationships between them."""

    entities: dict[str, StructType]
    relationships: tuple[Relationship, ...] = ()

    @classmethod
    def from_json(cls, document: str) -> "EntityModel":
        """Read `{"entities": [{"name", "attributes": [{"name", "type", "pk"}]}], ...}`.

        Table names are the entities' names in lower case. Optional `relationships` have `from`,
        `to` and `cardinality`.
        """
        try:
            spec = json.loads(document, parse_constant=_reject_constant)
        except (ValueError, RecursionError) as error:
            raise InvalidModelError(f"not JSON: {error}") from error
        entities = {
            entity["name"].lower(): StructType(
                [_to_struct_field(a) for a in _get_named_objects(entity, "attributes")]
            )
            for entity in _get_named_objects(spec, "entities")
        }
        return cls(entities, tuple(_parse_relationships(spec)))

    @property
    def flat_schema(self) -> StructType:
        """The combined schema of all entities, with columns deduplicated by name."""
        fields = {
            field.name: field for schema in self.entities.values() for field in schema
        }
        return StructType(
            [StructField(name, field.dataType) for name, field in fields.items()]
        )


def split_entities(df: DataFrame, model: EntityModel) -> dict[str, DataFrame]:
    """Split a wide table into one projection per entity, keeping every row, even all-null ones."""
    return {
        name: df.selectExpr(*map(quoted, schema.names))
        for name, schema in model.entities.items()
    }


def create_model_tables(
    database: Database, model: EntityModel, batched: bool = False
) -> None:
    """Create an empty table with each entity's schema if it does not already exist."""
    for name, schema in model.entities.items():
        database.create_table(name, schema, batched)


def catalog_columns(database: Database) -> Iterator[tuple[str, int, str, str, bool]]:
    """Yield the table, position, name, type and primary key flag of each column in the catalog."""
    for table in database.list_tables():
        for position, field in enumerate(database.read_table(table).schema, start=1):
            is_primary_key = field.metadata.get("comment") == PRIMARY_KEY_COMMENT
            yield table, position, field.name, field.dataType.simpleString(), is_primary_key


def _get_named_objects(parent: object, key: str) -> list[dict]:
    """Return `parent[key]`, validated as a non-empty list of objects with valid, unique names."""
    items = parent.get(key) if isinstance(parent, dict) else None
    if not isinstance(items, list) or not items:
        raise InvalidModelError(f"a list of {key} is missing or empty")
    seen = set()
    for item in items:
        name = item.get("name") if isinstance(item, dict) else None
        if not isinstance(name, str) or not _NAME_PATTERN.fullmatch(name):
            raise InvalidModelError(f"invalid name among the {key}: {name!r}")
        if name.lower() in seen:
            raise InvalidModelError(f"repeated name among the {key}: {name}")
        seen.add(name.lower())
    return items


def _to_struct_field(attribute: dict) -> StructField:
    name = attribute["name"]
    type_name = attribute.get("type")
    if not isinstance(type_name, str) or type_name not in ATTRIBUTE_TYPES:
        raise InvalidModelError(f"unknown type for {name}: {type_name!r}")
    metadata = {"comment": PRIMARY_KEY_COMMENT} if attribute.get("pk") is True else {}
    return StructField(name, ATTRIBUTE_TYPES[type_name], metadata=metadata)


def _parse_relationships(spec: dict) -> Iterator[Relationship]:
    relationships = spec.get("relationships")
    for relationship in relationships if isinstance(relationships, list) else ():
        match relationship:
            case {
                "from": str(parent),
                "to": str(child),
                "cardinality": str(cardinality),
            }:
                yield Relationship(parent.lower(), child.lower(), cardinality)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
