"""Schemas and column groups for the register's tables and documents.

Column names stay in the original Italian to match the data that the register's users exchange.
"""

ADDRESSES_SCHEMA = """
    row_ord bigint, release_id string, codice_comune string, codice_istat string,
    progressivo_nazionale bigint, odonimo string, localita string, progressivo_accesso bigint,
    civico string, esponente string, coord_x_comune string, coord_y_comune string,
    loaded_at timestamp
"""
STREETS_SCHEMA = """
    row_ord bigint, release_id string, codice_comune string, codice_istat string,
    progressivo_nazionale bigint, odonimo string, localita string, totale_accessi bigint,
    loaded_at timestamp
"""
REGISTRY_SCHEMA = """
    codistat string, denominazione_it string, siglaprovincia string, idregione string,
    dataistituzione date, datacessazione date
"""
CONTROL_POINTS_SCHEMA = (
    "codice_comune string, grid_x double, grid_y double, lon double, lat double"
)
DUMP_FILES_SCHEMA = "file_name string, field_sep string, header_text string"
DUMP_LINES_SCHEMA = "line_ord bigint, file_name string, line_text string"
STATS_ARCHIVES_SCHEMA = "file_name string, doc_text string"

STATS_DOCUMENT_SCHEMA = """
    data_rilascio string, data_elaborazione string, chunk_size_usato bigint,
    file_input struct<indirizzi: string, strade: string>,
    statistiche struct<
        tot_comuni: bigint, tot_strade: bigint, tot_civici: bigint,
        tot_civici_con_coord: bigint, comuni_con_civici_georef: bigint,
        strade_per_comune: struct<media: double, mediana: double, min: bigint, max: bigint>,
        civici_per_comune: struct<media: double, mediana: double, min: bigint, max: bigint>>
"""

ADDRESS_ID = "progressivo_accesso"
STREET_ID = "progressivo_nazionale"
COORDINATE_COLUMNS = ("coord_x_comune", "coord_y_comune")

# Composite key that identifies a municipality in a given release.
MUNICIPALITY_KEY = ("release_id", "codice_comune")

# Source columns of an address dump, excluding the metadata columns added at load time.
ADDRESS_CONTENT_COLUMNS = (
    "codice_comune",
    "codice_istat",
    STREET_ID,
    "odonimo",
    "localita",
    ADDRESS_ID,
    "civico",
    "esponente",
    *COORDINATE_COLUMNS,
)

# Source columns plus the altitude, which only some dumps include.
ADDRESS_DUMP_COLUMNS = (*ADDRESS_CONTENT_COLUMNS, "quota")

# Location columns tracked in the address history; changes to descriptive labels are ignored.
ADDRESS_STATE_COLUMNS = (
    "codice_comune",
    STREET_ID,
    "civico",
    "esponente",
    *COORDINATE_COLUMNS,
)

# Count columns of the municipality report.
REPORT_COUNT_COLUMNS = ("num_strade", "num_civici", "num_civici_con_coord")

# National totals, in the order used by archives and comparisons.
METRICS = (
    "tot_comuni",
    "tot_strade",
    "tot_civici",
    "tot_civici_con_coord",
    "comuni_con_civici_georef",
)

# Archive distribution fields keyed by flattened column prefix, and the statistics each contains.
DISTRIBUTIONS = {"strade": "strade_per_comune", "civici": "civici_per_comune"}
DISTRIBUTION_STATS = ("media", "mediana", "min", "max")
