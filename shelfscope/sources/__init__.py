"""Readers and writers of the catalog, raw listings, crawl targets and pages."""
