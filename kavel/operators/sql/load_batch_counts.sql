-- Distinct load batches and their rows per writer and outcome.
WITH batches AS (
    SELECT worker, outcome, batch_id, max(n_rows) AS n_rows
    FROM writer_batches GROUP BY worker, outcome, batch_id
)
SELECT worker, outcome, count(*) AS n_batches, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM batches GROUP BY worker, outcome
