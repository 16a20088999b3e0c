SELECT r.run_id, r.task_id, r.started_at, other.run_id AS other_run_id,
       (epoch_us(other.ended_at) - epoch_us(r.started_at)) / 1e6 AS overlap_s
FROM task_runs r JOIN task_runs other
  ON other.task_id = r.task_id AND other.ended_at > r.started_at
 AND (other.started_at, other.run_id) < (r.started_at, r.run_id)
QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY other.ended_at DESC, other.run_id DESC) = 1
