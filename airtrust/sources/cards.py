"""Markdown reports, such as model cards, stored alongside the model or method they document."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtrust.sources.files import Folder

_MAX_DISPLAY_ROWS = 500


@dataclass(frozen=True)
class ReportPage:
    """A Markdown page shared by multiple jobs, each of which writes its own sections."""

    folder: Folder
    title: str
    file_name: str = "model_card.md"

    def record_text(self, section: str, text: str) -> None:
        """Add a section, or replace the existing section with the same heading."""
        existing = (
            self.read().split("\n## ")[1:] if self.folder.holds(self.file_name) else []
        )
        sections = {
            heading: body
            for heading, _, body in (part.partition("\n") for part in existing)
        }
        sections[section] = f"\n{text.strip()}\n"
        page = "".join(f"\n## {heading}\n{body}" for heading, body in sections.items())
        self.folder.write_text(self.file_name, f"# {self.title}\n{page}")

    def record_facts(self, section: str, values: Mapping[str, object]) -> None:
        self.record_text(
            section, _render_markdown_table(["name", "value"], values.items())
        )

    def record_report(self, section: str, report: DataFrame) -> DataFrame:
        """Write ``report`` to Parquet next to the page, add a preview section, and return the stored DataFrame."""
        report_path = f"reports/{uuid.uuid4().hex}"
        report.write.parquet((self.folder / report_path).path)
        stored = self.folder.spark.read.schema(report.schema).parquet(
            (self.folder / report_path).path
        )
        rows = stored.orderBy(*stored.columns).take(_MAX_DISPLAY_ROWS + 1)
        truncation_note = (
            f"These are the first {_MAX_DISPLAY_ROWS} rows. "
            if len(rows) > _MAX_DISPLAY_ROWS
            else ""
        )
        table = _render_markdown_table(stored.columns, rows[:_MAX_DISPLAY_ROWS])
        self.record_text(
            section,
            f"{table}\n\n{truncation_note}The whole table is in `{report_path}`.",
        )
        return stored

    def report(self, section: str) -> DataFrame:
        """Read the full table most recently recorded under ``section``."""
        report_path = (
            self.read()
            .partition(f"\n## {section}\n")[2]
            .partition("\n## ")[0]
            .split("`")[-2]
        )
        return self.folder.spark.read.parquet((self.folder / report_path).path)

    def read(self) -> str:
        return self.folder.read_text(self.file_name)


def _render_markdown_table(
    columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> str:
    def format_cell(value: object) -> str:
        text = (
            ""
            if value is None
            else f"{value:.6g}" if isinstance(value, float) else str(value)
        )
        return " ".join(text.replace("|", "\\|").split())

    lines = [columns, ["---"] * len(columns), *rows]
    return "\n".join(f"| {' | '.join(map(format_cell, line))} |" for line in lines)
