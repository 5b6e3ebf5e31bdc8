-- The default times of the year-end exports.
SELECT strftime(moment, '%Y-%m-%d-%H-%M-%S') AS snapshot_label, timezone('UTC', moment) AS taken_at
FROM unnest(['2020-12-31 02:00:00', '2022-12-31 02:00:00', '2023-12-31 02:00:00']::TIMESTAMP[]) AS times(moment)
