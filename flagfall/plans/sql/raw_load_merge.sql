FROM raw UNION ALL FROM unseen
