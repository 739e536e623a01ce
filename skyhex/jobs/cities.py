"""Jobs that load cities and assign them to grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from skyhex.curation import cities
from skyhex.jobs.outcome import Outcome, report
from skyhex.operators.documents import DocumentFunction, map_documents
from skyhex.operators.keyed import merge
from skyhex.session import checkpoint, checkpoint_and_measure
from skyhex.settings import DEFAULTS, Settings
from skyhex.sources.json_arrays import merge_file_slices
from skyhex.sources.warehouse import Warehouse
from skyhex.tables import CITIES, CITY_DOCS, CITY_FILES, WEATHER_CURRENT, Table

REJECTED_CITY_INPUT = Table(
    "rejected_city_input",
    CITY_FILES.pick("file_id", "file_name")
    | {"pos": "int", "doc_id": "bigint", "rejection": "string"},
    key=("file_id", "file_name", "pos"),
)


def load_city_list(
    warehouse: Warehouse, files: DataFrame, *, append: bool = False
) -> Outcome:
    """Load city files into the raw table, overwriting it unless ``append`` is set.

    Accepts whole files or file slices. Unreadable files and duplicate document ids are recorded in
    ``rejected_city_input``. The result contains the loaded documents with their file and position.
    """
    target = warehouse[CITY_DOCS]
    parsed = checkpoint(cities.parse_city_files(files))
    parsed = merge_file_slices(parsed) if "first_pos" in files.columns else parsed
    validated, counts = checkpoint_and_measure(
        cities.with_rejection_reason(parsed, target.read() if append else None),
        loaded=count_if(col("rejection").isNull()),
        rejected_files=count_if(~col("readable")),
        repeated_ids=count_if(col("readable") & col("rejection").isNotNull()),
    )
    accepted = validated.filter(col("rejection").isNull())
    warehouse[REJECTED_CITY_INPUT].overwrite(
        validated.filter(col("rejection").isNotNull())
    )
    if append:
        target.append(accepted)
    else:
        target.overwrite(accepted)
    return report("load_city_list", accepted.drop("readable", "rejection"), **counts)


def load_documents(
    warehouse: Warehouse,
    table: Table,
    documents: DataFrame,
    *,
    transform: DocumentFunction | None = None,
    append: bool = False,
) -> Outcome:
    """Load documents into a raw table. An optional ``transform`` can modify or drop each one."""
    if transform:
        documents = map_documents(documents, transform)
    target = warehouse[table]
    n_loaded = target.append(documents) if append else target.overwrite(documents)
    return report("load_documents", target.read(), loaded=n_loaded)


def upsert_cities(warehouse: Warehouse, settings: Settings = DEFAULTS) -> Outcome:
    """Upsert one country's raw documents into the city table.

    Cells are computed separately by ``index_cities``. The result contains every city with its
    merge ``action``.
    """
    changes = cities.city_changes(warehouse[CITY_DOCS].read(), settings.country)
    merged, counts = checkpoint_and_measure(
        merge(warehouse[CITIES].read(), changes, CITIES.key),
        upserted=count_if(col("action") != "kept"),
        inserted=count_if(col("action") == "inserted"),
    )
    if counts["upserted"]:
        warehouse[CITIES].overwrite(merged)
    return report("upsert_cities", merged, **counts)


def index_cities(warehouse: Warehouse) -> Outcome:
    """Recompute every city's cell. The result includes ``valid`` and ``changed`` flags."""
    indexed, counts = checkpoint_and_measure(
        cities.with_recomputed_cells(
            warehouse[CITIES].read(), warehouse.grid_of(CITIES)
        ),
        indexed=count_if("valid"),
        skipped=count_if(~col("valid")),
        changed=count_if("changed"),
    )
    if counts["changed"]:
        warehouse[CITIES].overwrite(indexed)
    return report("index_cities", indexed, **counts)


def populate_weather_cells(warehouse: Warehouse) -> Outcome:
    """Index the cities and insert a placeholder for each city cell missing from current weather.

    The result contains every cell with its ``added`` flag and ``n_cities``.
    """
    warehouse.grid_of(CITIES, WEATHER_CURRENT)
    indexed, city_counts = index_cities(warehouse)
    current = warehouse[WEATHER_CURRENT]
    cells, counts = checkpoint_and_measure(cities.city_cells(indexed), cells=count("*"))
    seeded = cities.seed_cells(current.read(), cells)
    placeholders = cells.withColumns({"last_updated": lit(None), "weather": lit(None)})
    n_added = current.append_absent(placeholders)
    return report(
        "populate_weather_cells", seeded, **city_counts, **counts, added=n_added
    )
