SELECT DISTINCT scheme_category FROM readable_history WHERE scheme_category IS NOT NULL
