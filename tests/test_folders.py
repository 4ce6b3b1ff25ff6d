"""Campaign folders whose short name is blank or used by two of them; all made up."""

from promolens.plans import ingest_jobs
from promolens.sources.templates import load_settings
from promolens.spec import KPI_SWITCHES

from builders import file_rows, template_lines, write_tables


def test_every_folder_keeps_its_files(spark, tmp_path):
    files = []
    for folder, short in (("A", "twin"), ("B", "Twin "), ("C", "")):
        settings = [folder, short, "activated", "2024-01-08", "2024-01-14", "", ""] + ["FALSE"] * len(KPI_SWITCHES) + ["", ""]
        files += file_rows(f"campaigns/{folder}/{folder}_template.csv", template_lines(settings, [["Test", "", "", f"Cell {folder}", "", "", "", "", ""]]))
        files += file_rows(f"campaigns/{folder}/Cell {folder} (1).csv", ["user_id", "1"]) + file_rows(f"campaigns/{folder}/notes.txt", ["x"])
    root = write_tables(spark, str(tmp_path), {"campaign_files": files})
    got = {(r["file_path"], r["campaign"], r["target_name"]) for r in ingest_jobs.assign_list_files(spark, root).collect()}
    assert got == {(f"campaigns/{f}/{name}", c, t) for f, c in (("A", "twin"), ("B", "twin"), ("C", None))
                   for name, t in ((f"Cell {f} (1).csv", f"Cell {f}"), ("notes.txt", None))}
    checks = {(r["campaign"], r["check"]) for r in ingest_jobs.validate_campaign_templates(spark, root).collect()}
    assert (None, "short_name") in checks and not any(check == "target_without_files" for _, check in checks)
    # an ingest goes by short name: the first folder has it, with its own targets
    settings = load_settings(spark.read.parquet(f"{root}/campaign_files.parquet"))
    assert [(s.folder, [t.target_name for t in s.targets]) for s in settings.values()] == [("campaigns/A", ["Cell A"])]
