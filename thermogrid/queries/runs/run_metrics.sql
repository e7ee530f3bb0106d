-- uses: attempts
SELECT deployment_id, run_date, run_ts,
       unnest(['WeatherRecordsIngested', 'EnergyRecordsIngested', 'TotalRecordsIngested', 'IngestionDurationMs', 'PipelineSuccess']) AS metric,
       unnest([weather_records, energy_records, total_records, duration_ms, (status = 'SUCCESS')::BIGINT]) AS value,
       unnest(['Count', 'Count', 'Count', 'Milliseconds', 'Count']) AS unit
FROM attempts
