-- The jobs that succeeded.
SELECT * FROM shaped_jobs WHERE status = 'OK'
