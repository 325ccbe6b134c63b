"""A preview job that verifies input files are readable from their storage location."""

from clickloom.plans.deliveries.inspection import first_lines
from clickloom.sources.text_files import TextFiles
from clickloom.storage.folders import create_run_folder
from clickloom.storage.outputs import JobResult, write_lines
from clickloom.storage.scratch import materialize

# Output line format: file name, position, line.
PREVIEW_LINE = "%s:%s:%s"


def preview_files(files: TextFiles, output: str) -> JobResult:
    """Write each file's first two lines to ``preview``. Only the start of each file is read."""
    preview = materialize(first_lines(files))
    folder = create_run_folder(files.spark, output)
    write_lines(
        preview.orderBy("file_name", "position"),
        f"{folder}/preview",
        PREVIEW_LINE,
        *preview.columns,
    )
    return JobResult(folder, preview)
