"""Column functions: Unicode trimming, dates, time-sortable ids, domains and UTC helpers."""
