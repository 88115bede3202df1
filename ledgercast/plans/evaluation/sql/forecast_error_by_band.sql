-- uses: damped_mean_errors
WITH bands (label, lower_bound, upper_bound) AS (
    VALUES ('Até 5 mil', 0e0, 5e3), ('5 a 10 mil', 5e3, 10e3), ('10 a 20 mil', 10e3, 20e3),
           ('20 a 50 mil', 20e3, 50e3), ('Acima de 50 mil', 50e3, NULL)
)
SELECT bands.*, count(*) AS n, avg(model_error) AS model_mae, avg(baseline_error) AS baseline_mae
FROM damped_mean_errors JOIN bands ON actual >= lower_bound AND (actual < upper_bound OR upper_bound IS NULL)
GROUP BY ALL
