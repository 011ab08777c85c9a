"""Read input tables and validate them against their declared schemas."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from demandlens import schemas
from demandlens.functions.text import decoded_path
from demandlens.parallel import run_in_parallel
from demandlens.sources.dated import DatedTable
from demandlens.sources.files import Location, get_input_files, literal_pattern
from demandlens.sources.footers import FileSchemaGroup, group_files_by_schema

_DATASET_PATH_PATTERN = r"([^/]*)\.parquet(?:/|$)"
_INTEGER_PATTERN = r"^\s*([+-]?\d+)(?:\.0*)?\s*$"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, failing fast if a declared column is missing or has the wrong type.

    Without this check, Spark would fill a missing column with nulls and every report would be
    silently wrong. Every file's footer is validated, regardless of the number of files.
    """
    df = spark.read.schema(schema).parquet(path)
    files = get_input_files(df)
    if not files:
        raise FileNotFoundError(f"there is no Parquet file at {path}")
    _validate_file_schemas(spark, files, schema)
    return df


def read_extract_files(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read extracts stored as ``<dataset>.parquet`` files or directories, validating every file.

    ``column_mapping`` maps canonical column names to source names where they differ. Source names
    may contain spaces and backticks, so the columns are renamed before anything references them.
    """
    target_fields = [
        field for field in schemas.DEMAND_EXTRACTS if field.name != "dataset"
    ]
    source_schema = StructType(
        [
            StructField(column_mapping.get(f.name, f.name), f.dataType)
            for f in target_fields
        ]
    )
    df = spark.read.schema(source_schema).parquet(path, recursiveFileLookup=True)
    files = get_input_files(df)
    for file in files:
        if not re.search(_DATASET_PATH_PATTERN, file):
            raise ValueError(
                f"{file} is not part of a file or folder named <dataset>.parquet"
            )
    _validate_file_schemas(spark, files, source_schema)
    dataset = F.regexp_extract(
        decoded_path("_metadata.file_path"), _DATASET_PATH_PATTERN, 1
    )
    return df.select(dataset, "*").toDF(
        "dataset", *(field.name for field in target_fields)
    )


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate a DataFrame against a declared schema and cast it to that schema.

    Extra columns are dropped, except for ``problem``, which holds row-level errors found upstream.
    """
    schemas.check_schema(dict(df.dtypes), schema, source)
    columns = [df[field.name].cast(field.dataType) for field in schema]
    return df.select(*columns, *{"problem"}.intersection(df.columns))


def read_subscription_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read subscription sheets exported as CSV, using each file's own header.

    Spreadsheets may export 1 as ``1.0``. If ``convert_uom`` is not an integer, the row's
    ``problem`` is set to 'bad_convert_uom', since its report could be in the wrong units.
    """
    schema = schemas.SUBSCRIPTIONS

    def read_sheet(file: str) -> DataFrame:
        pattern = literal_pattern(file)
        header_schema = spark.read.csv(pattern, header=True).schema
        df = spark.read.csv(
            pattern, header_schema, header=True, multiLine=True, escape='"'
        )
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        df = enforce_schema(df, string_schema, file)
        integer_cols = {
            name: F.regexp_extract(name, _INTEGER_PATTERN, 1).try_cast(
                schema[name].dataType
            )
            for name in ("portfolio_id", "convert_uom")
        }
        is_invalid_uom = (F.trim("convert_uom") != "") & integer_cols[
            "convert_uom"
        ].isNull()
        return df.withColumns(
            {**integer_cols, "problem": F.when(is_invalid_uom, "bad_convert_uom")}
        )

    files = get_input_files(spark.read.text(path, recursiveFileLookup=True))
    if not files:
        raise FileNotFoundError(f"there is no subscription sheet at {path}")
    return reduce(
        DataFrame.union,
        run_in_parallel(spark, *(partial(read_sheet, f) for f in files)),
    )


def _validate_file_schemas(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> None:
    for types, num_files, _, first_file in group_files_by_schema(spark, files):
        source = (
            first_file
            if num_files == 1
            else f"{first_file} and {num_files - 1} more like it"
        )
        schemas.check_schema(types, schema, source)


class _LazyInput:
    """Descriptor that loads an ``Inputs`` table on first access."""

    def __init__(self, schema: StructType):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, inputs: "Inputs | None", owner: type) -> "DataFrame | _Input":
        if inputs is None:
            return self
        if inputs.folder is None:
            raise LookupError(f"the input {self.name} is needed, but was not given")
        df = read_parquet(inputs.spark, inputs.path(self.name), self.schema)
        setattr(inputs, self.name, df)
        return df


class Inputs:
    """A job's input tables, read from ``<input_dir>/<name>.parquet`` or passed as named DataFrames.

    A job needs only the tables that it reads. To take the facts from a database and the rest
    from a directory, use ``Inputs(spark, input_dir, warehouse_facts=facts)``.
    """

    warehouse_facts = _LazyInput(schemas.WAREHOUSE_FACTS)
    dim_product = _LazyInput(schemas.DIM_PRODUCT)
    dim_location = _LazyInput(schemas.DIM_LOCATION)
    dim_matrix = _LazyInput(schemas.DIM_MATRIX)
    extract_specs = _LazyInput(schemas.EXTRACT_SPECS)
    demand_extracts = _LazyInput(schemas.DEMAND_EXTRACTS)
    extract_csv_lines = _LazyInput(schemas.EXTRACT_CSV_LINES)
    subscriptions = _LazyInput(schemas.SUBSCRIPTIONS)
    brand_overrides = _LazyInput(schemas.BRAND_OVERRIDES)
    item_history = _LazyInput(schemas.ITEM_HISTORY)
    report_interactions = _LazyInput(schemas.REPORT_INTERACTIONS)

    def __init__(
        self, spark: SparkSession, input_dir: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = input_dir
        self._given = set(tables)
        for name, df in tables.items():
            setattr(self, name, enforce_schema(df, getattr(Inputs, name).schema, name))

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables replaced."""
        loaded = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        updated = Inputs(self.spark, self.folder, **(loaded | tables))
        updated._given = self._given | tables.keys()
        return updated

    def dated(self, name: str) -> DatedTable:
        """Return a table, with timestamp-based file skipping if it is read from the directory."""
        return DatedTable(
            getattr(self, name), None if name in self._given else self.path(name)
        )

    def check(self, *names: str) -> "Inputs":
        """Eagerly validate the named tables, so invalid input fails a job before it writes."""
        run_in_parallel(self.spark, *(partial(getattr, self, name) for name in names))
        return self

    def layouts(self) -> Iterator[tuple[str, FileSchemaGroup, list[str]]]:
        """Yield (table name, schema group, mismatches) for each file schema in the directory."""
        for name, attr in vars(Inputs).items():
            if (
                isinstance(attr, _LazyInput)
                and Location(self.spark, self.path(name)).exists()
            ):
                files = get_input_files(
                    self.spark.read.schema(attr.schema).parquet(self.path(name))
                )
                for group in group_files_by_schema(self.spark, files):
                    yield name, group, schemas.find_schema_mismatches(
                        group.types, attr.schema
                    )

    def path(self, name: str) -> str:
        """Return a table's expected path in the input directory."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table was passed in or exists in the input directory."""
        if name in vars(self):
            return True
        return (
            self.folder is not None and Location(self.spark, self.path(name)).exists()
        )
