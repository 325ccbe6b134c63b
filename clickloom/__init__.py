"""PySpark jobs for page-view, hashtag, recommendation and graph analytics, and for corpus preparation."""
