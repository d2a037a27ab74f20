"""Small invented bibliography records for tests; every name, venue and key is made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def record(tag: str, key: str, children: list[str]) -> str:
    return "\n".join([f'<{tag} mdate="2020-01-01" key="{key}">', *children, f"</{tag}>"])


# Made-up records: roster people are Ann, Bo (also written "Bo K") and Cy (also "Cy J");
# Xi and Yu are not on the roster.
T1 = record("article", "t/1", ["<author>Xi</author>", "<author>Yu</author>", "<title>A.</title>", "<journal>J1</journal>"])
T2 = record("article", "t/2", ["<author>Xi</author>", "<author>Yu</author>", "<author>Ann</author>", "<journal>J1</journal>"])
T3 = record("article", "t/3", ["<author>Bo K</author>", "<author>Cy J</author>", "<title>Example.</title>", "<journal>J2</journal>"])
T4 = record("inproceedings", "t/4", ["<author>Ann</author>", "<author>Xi</author>", "<author>Bo</author>", "<booktitle>C1</booktitle>"])
T5 = record("proceedings", "t/5", ["<editor>Xi</editor>", "<editor>Z&ouml;e</editor>", "<editor>J&uuml;n</editor>", "<booktitle>C&auml;</booktitle>"])
T6 = record("article", "t/6", ["<title>Nothing.</title>"])
T7 = record("proceedings", "t/7", ["<editor>Xi</editor>", "<booktitle>C2</booktitle>", "<publisher>P1</publisher>"])

ROSTER = ["Ann = Ann", "Bo = Bo", "Bo K = Bo", "Cy = Cy", "Cy J = Cy"]


def records_df(spark: SparkSession, xmls: list[str]) -> DataFrame:
    rows = []
    for i, xml in enumerate(xmls, start=1):
        tag = xml[1 : xml.index(" ")]
        rows.append((i, "dumps/2024-01/part.xml", 100 * i, tag, None, xml))
    schema = "record_id long, path string, end_offset long, record_type string, loaded_at timestamp, xml string"
    return spark.createDataFrame(rows, schema)


def roster_df(spark: SparkSession, lines: list[str] = ROSTER) -> DataFrame:
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")
