"""Drop zone tables made from CSV texts."""

from datetime import datetime, timedelta


def drop_zone(spark, files, arrived=None):
    """Tables for a drop zone given {path: text}; arrival order follows the dict order."""
    base = datetime(2024, 1, 1)
    file_rows, line_rows = [], []
    for i, (path, content) in enumerate(files.items()):
        account = path.split("/")[1]
        records = split_records(content)
        skip = 3 if account == "venmo" else (0 if account == "amexsv" else 1)
        header = "\n".join(records[:skip]) if skip else None
        when = (arrived or {}).get(path, base + timedelta(hours=i))
        file_rows.append((path, account, when, header))
        for n, rec in enumerate(records[skip:], start=1):
            line_rows.append((path, n, rec))
    files_df = spark.createDataFrame(file_rows, "path string, account string, arrived_at timestamp, "
                                                "header_text string")
    lines_df = spark.createDataFrame(line_rows, "source_file string, record_no bigint, line string")
    return files_df, lines_df


def split_records(content):
    """CSV text to records, keeping quoted line breaks inside their record."""
    records, current, quotes = [], [], 0
    for line in content.split("\n"):
        current.append(line)
        quotes += line.count('"')
        if quotes % 2 == 0:
            records.append("\n".join(current))
            current, quotes = [], 0
    if current:
        records.append("\n".join(current))
    return records
