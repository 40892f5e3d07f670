"""Readers and writers: report tables, raw CSV report files, workbooks, versioned saves."""
