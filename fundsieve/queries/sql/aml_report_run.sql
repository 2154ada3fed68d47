SELECT * FROM ${report_summary}
