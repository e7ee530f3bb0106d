-- uses: landing_calendar
SELECT dataset, date, state AS reason FROM landing_calendar WHERE state <> 'landed'
