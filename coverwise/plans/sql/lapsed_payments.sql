SELECT * FROM {{lapsed_botched}}
UNION ALL
SELECT * FROM {{lapsed_botched_corrections}}
UNION ALL
SELECT * FROM {{lapsed_genuine}}
UNION ALL
SELECT * FROM {{lapsed_next_amendment}}
UNION ALL
SELECT * FROM {{lapsed_next_corrections}}
UNION ALL
SELECT * FROM {{lapsed_corrections}}
