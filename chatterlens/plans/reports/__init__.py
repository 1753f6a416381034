"""Report jobs that read raw exports and write a directory of text files.

Each ``run_*`` function takes text files or line tables, fails if the output directory exists, and
returns a :class:`chatterlens.storage.reports.Report`.
"""
