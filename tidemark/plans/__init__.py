"""Complete jobs. Each job reads the feed tables below ``tables_dir`` and returns a lazy DataFrame.

Jobs pin the session time zone to UTC (see ``tidemark.sources.tables.use_utc``) so that
``TIMESTAMP`` results show as the UTC hours the feed uses.
"""
