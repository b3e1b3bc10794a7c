"""Reference SQL for queries whose result plain SQL can state.

Each constant computes, over the input tables registered as views under
their own names, exactly what the job of the same name returns.  The tests
run them in DuckDB and compare.
"""

# Rows per area and day, rows without a date dropped.
DAILY_COUNTS_SQL = """
select area_id, incident_date as day, count(*)::bigint as event_count
from incident_reports where incident_date is not null group by all
"""

# Station days parsed from M/D/YY text (00-68 -> 20xx, 69-99 -> 19xx).
_STATION_DAY = """
    case when regexp_matches("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$') then
      try_strptime(format('{:04d}-{:02d}-{:02d}',
        case when regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 3)::int < 69
             then 2000 else 1900 end + regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 3)::int,
        regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 1)::int,
        regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2})\\s*$', 2)::int), '%Y-%m-%d')::date
    end
"""

LEFT_JOIN_DAILY_SQL = f"""
with c as ({DAILY_COUNTS_SQL}),
a as (select area_id, {_STATION_DAY} as day, "RAIN" as flag,
             case when isnan("TAVG") then null else "TAVG" end as reading_a
      from station_daily)
select c.area_id, c.day, c.event_count, a.flag, a.reading_a
from c left join a on a.area_id = c.area_id and a.day = c.day
"""

SELECT_RENAME_SQL = """
select area_id, "DATE" as "Date", "RAIN" as "Rain", "TAVG" as reading from station_daily
"""

ROW_MEAN_SQL = """
with v as (select "STATION", "DATE",
  case when isnan("TMAX") then null else "TMAX" end as a,
  case when isnan("TMIN") then null else "TMIN" end as b,
  case when isnan("TAVG") then null else "TAVG" end as c from station_daily)
select "STATION", "DATE",
  case when (a is not null)::int + (b is not null)::int + (c is not null)::int = 0 then null
       else (coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0))
            / ((a is not null)::int + (b is not null)::int + (c is not null)::int) end as mean_temp
from v
"""

NORMALIZE_DATES_SQL = """
with p as (select "STATION", "DATE",
  regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2}|\\d{4})\\s*$', 1) as m,
  regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2}|\\d{4})\\s*$', 2) as d,
  regexp_extract("DATE", '^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{2}|\\d{4})\\s*$', 3) as y
  from station_daily)
select "STATION", "DATE",
  case when y = '' then null else try_strptime(format('{:04d}-{:02d}-{:02d}',
    case when length(y) = 4 then y::int when y::int < 69 then 2000 + y::int else 1900 + y::int end,
    m::int, d::int), '%Y-%m-%d')::date end as day
from p
"""

ENCODE_FLAG_SQL = """
select "STATION", "DATE", "RAIN", case "RAIN" when 'YES' then 1 when 'NO' then 0 end::int as code from station_daily
"""

FORMAT_TIMESTAMPS_SQL = """
select row_id,
  strftime(incident_datetime, '%Y-%m-%d %H:%M:%S') as incident_datetime,
  strftime(report_datetime, '%Y-%m-%d %H:%M:%S') as report_datetime,
  strftime(data_as_of, '%Y-%m-%d %H:%M:%S') as data_as_of,
  strftime(incident_date, '%m/%d/%Y') as incident_date
from incident_reports
"""

FILTER_DATE_RANGE_SQL = """
select row_id, incident_datetime, data_as_of from incident_reports
where incident_datetime >= timestamp '2020-03-01 00:00:00' and incident_datetime < timestamp '2020-04-01 00:00:00'
"""

CURRENT_INCIDENTS_SQL = """
select row_id, incident_id, area_id, incident_datetime, incident_code, incident_category, resolution, data_as_of
from incident_reports
qualify row_number() over (partition by row_id order by data_as_of desc) = 1
"""

PAGE_ROWS_SQL = """
select * from (
  select row_number() over (order by row_id, data_as_of)::bigint as pos, row_id, data_as_of, resolution
  from incident_reports) where pos between 21 and 30
"""

TABLE_SHAPE_SQL = """
select 'incident_reports' as table_name, (select count(*) from incident_reports)::bigint as row_count, 26 as column_count
union all select 'feed_pages', (select count(*) from feed_pages)::bigint, 8
union all select 'station_daily', (select count(*) from station_daily)::bigint, 9
union all select 'weather_pages', (select count(*) from weather_pages)::bigint, 6
union all select 'export_files', (select count(*) from export_files)::bigint, 5
"""

STATION_AUDIT_SQL = f"""
with r as (select area_id, {_STATION_DAY} as day, "RAIN", "PRCP", "TAVG",
                  upper(trim("RAIN", ' \t\n\r')) as rn from station_daily),
d as (select area_id, day, count(*) as k from r where day is not null group by all)
select t.area_id, t.rows,
  (762 - coalesce((select count(*) from d where d.area_id = t.area_id
                   and d.day between date '2019-01-01' and date '2021-01-31'), 0))::bigint as missing_days,
  coalesce((select count(*) from d where d.area_id = t.area_id and d.k >= 2), 0)::bigint as repeated_days,
  t.bad_rain, t.missing_tavg, t.conflicts
from (select area_id, count(*)::bigint as rows,
        count(*) filter (where "RAIN" is null or "RAIN" not in ('YES', 'NO'))::bigint as bad_rain,
        count(*) filter (where "TAVG" is null or isnan("TAVG"))::bigint as missing_tavg,
        count(*) filter (where (rn = 'YES' and "PRCP" = 0) or (rn = 'NO' and "PRCP" > 0))::bigint as conflicts
      from r group by all) t
"""

LAND_STATION_EXPORT_SQL = f"""
select area_id, "STATION" as station, {_STATION_DAY} as day,
  case when isnan("PRCP") then null else "PRCP" end as prcp,
  case when upper(trim("RAIN", ' \t\n\r')) in ('YES', 'NO') then upper(trim("RAIN", ' \t\n\r')) end as rain,
  case when isnan("TAVG") then null else "TAVG" end as tavg,
  case when isnan("TMAX") then null else "TMAX" end as tmax,
  case when isnan("TMIN") then null else "TMIN" end as tmin
from station_daily where {_STATION_DAY} is not null
"""

# The daily panel, given the ingested scraped series as a view named series_b.
DAILY_PANEL_SQL = f"""
with c as ({DAILY_COUNTS_SQL}),
a as (select area_id, {_STATION_DAY} as day, "RAIN" as flag,
             case when isnan("TAVG") then null else "TAVG" end as reading_a
      from station_daily),
b as (select area_id, date as day, temp_avg as reading_b from series_b)
select c.area_id, c.day, c.event_count, a.flag, a.reading_a, b.reading_b,
  case when a.reading_a is null and b.reading_b is null then null
       else (coalesce(a.reading_a, 0) + coalesce(b.reading_b, 0))
            / ((a.reading_a is not null)::int + (b.reading_b is not null)::int) end as reading
from c left join a on a.area_id = c.area_id and a.day = c.day
       left join b on b.area_id = c.area_id and b.day = c.day
"""

# Average rank of each day's count within its area (ties share the mean position).
AVERAGE_RANK_SQL = f"""
with c as ({DAILY_COUNTS_SQL})
select area_id, day, event_count,
  (rank() over (partition by area_id order by event_count)
   + (count(*) over (partition by area_id, event_count) - 1) / 2.0)::double as rank
from c
"""

# The recorded feed: latest status-200 attempt per offset, its length, and
# the offsets a scan from 0 consumes.
_FEED_RECORD_JSON = (
    '[{"row_id":"VARCHAR","incident_id":"VARCHAR","incident_number":"VARCHAR",'
    '"incident_datetime":"VARCHAR","incident_date":"VARCHAR","report_datetime":"VARCHAR",'
    '"incident_code":"VARCHAR","incident_category":"VARCHAR","incident_subcategory":"VARCHAR",'
    '"incident_description":"VARCHAR","resolution":"VARCHAR","police_district":"VARCHAR",'
    '"latitude":"VARCHAR","longitude":"VARCHAR","data_as_of":"VARCHAR"}]'
)

_FEED_SCAN = f"""
recursive pg as (
  select area_id, request_offset, request_limit, body,
    case when regexp_matches(body, '^\\s*\\[') and json_valid(body) then json_array_length(body)::bigint end as n
  from feed_pages where status_code = 200
  qualify row_number() over (partition by area_id, request_offset order by fetched_at desc, fetch_id desc) = 1
),
scan as (
  select area_id, request_offset as off from pg where request_offset = 0
  union all
  select s.area_id, s.off + p.n from scan s
  join pg p on p.area_id = s.area_id and p.request_offset = s.off
  join pg q on q.area_id = s.area_id and q.request_offset = s.off + p.n
  where p.n > 0
),
path as (select p.* from pg p join scan s on s.area_id = p.area_id and s.off = p.request_offset),
recs as (
  select area_id, request_offset,
    unnest(from_json(body, '{_FEED_RECORD_JSON}')) as rec,
    unnest(generate_series(0, n - 1))::bigint as position
  from path where n > 0
)"""

_FEED_TS = "try_strptime({}, '%Y-%m-%dT%H:%M:%S.%g')::timestamp"

LAND_INCIDENT_FEED_SQL = f"""
with {_FEED_SCAN},
typed as (
  select area_id, try_cast(rec.row_id as bigint) as row_id, try_cast(rec.incident_id as bigint) as incident_id,
    rec.incident_number, {_FEED_TS.format('rec.incident_datetime')} as incident_datetime,
    ({_FEED_TS.format('rec.incident_date')})::date as incident_date,
    {_FEED_TS.format('rec.report_datetime')} as report_datetime,
    rec.incident_code, rec.incident_category, rec.incident_subcategory, rec.incident_description,
    rec.resolution, rec.police_district, try_cast(rec.latitude as double) as latitude,
    try_cast(rec.longitude as double) as longitude, {_FEED_TS.format('rec.data_as_of')} as data_as_of
  from recs
)
select * from typed
qualify row_number() over (partition by area_id, row_id order by data_as_of desc) = 1
"""

RESUME_FEED_SCAN_SQL = f"""
with {_FEED_SCAN},
last as (select * from path qualify row_number() over (partition by area_id order by request_offset desc) = 1),
summary as (select area_id, count(*)::bigint as pages_done, coalesce(sum(n), 0)::bigint as records from path group by all)
select a.area_id,
  (case when l.area_id is null then 0 when l.n > 0 then l.request_offset + l.n when l.n is null then l.request_offset end)::bigint
    as next_offset,
  coalesce(l.n = 0, false) as complete,
  coalesce(s.pages_done, 0)::bigint as pages_done, coalesce(s.records, 0)::bigint as records
from (select distinct area_id from feed_pages) a
left join last l on l.area_id = a.area_id left join summary s on s.area_id = a.area_id
"""

READ_PAGED_API_SQL = f"""
with {_FEED_SCAN}
select area_id, request_offset, position, rec.row_id, rec.incident_datetime, rec.resolution, rec.data_as_of
from recs
where {_FEED_TS.format('rec.incident_datetime')} >= timestamp '2021-01-26 00:00:00'
  and {_FEED_TS.format('rec.incident_datetime')} < timestamp '2021-01-29 00:00:00'
qualify row_number() over (partition by area_id order by request_offset, position) <= 150
"""

FEED_SCAN_AUDIT_SQL = f"""
with {_FEED_SCAN},
att as (
  select area_id, count(*)::bigint as attempts, count(*) filter (where status_code <> 200)::bigint as failed,
    count(*) filter (where status_code = 200 and fetched_at > first_ok)::bigint as refetched
  from (select *, min(fetched_at) filter (where status_code = 200) over (partition by area_id, request_offset) as first_ok
        from feed_pages) group by all),
nonempty as (select *, max(request_offset) over (partition by area_id) as last_off from path where n > 0),
short as (select area_id, count(*) filter (where n < request_limit and request_offset <> last_off)::bigint as short_pages
          from nonempty group by all),
lack as (select area_id, count(*) filter (where rec.incident_category is null)::bigint as no_category,
           count(*) filter (where rec.latitude is null)::bigint as no_location from recs group by all)
select a.area_id, a.attempts, a.failed, a.refetched, coalesce(s.short_pages, 0)::bigint as short_pages,
  coalesce(l.no_category, 0)::bigint as no_category, coalesce(l.no_location, 0)::bigint as no_location
from att a left join short s on s.area_id = a.area_id left join lack l on l.area_id = a.area_id
"""

UPSERT_INCIDENTS_SQL = f"""
with landed as ({LAND_INCIDENT_FEED_SQL}),
incoming as (
  select row_id, incident_id, area_id, incident_datetime, incident_code, incident_category, resolution, data_as_of, 0 as pri
  from landed qualify row_number() over (partition by row_id order by data_as_of desc) = 1),
existing as (select *, 1 as pri from ({CURRENT_INCIDENTS_SQL}))
select row_id, incident_id, area_id, incident_datetime, incident_code, incident_category, resolution, data_as_of
from (select * from existing union all select * from incoming)
qualify row_number() over (partition by row_id order by data_as_of desc, pri desc) = 1
"""

STREAM_LAND_FEED_SQL = f"""
select area_id, row_id, incident_id, resolution, data_as_of from ({LAND_INCIDENT_FEED_SQL})
"""

# Per area: months from the month of the first incident day to the last one,
# the page address of each and the stored fetches of that month.
MONTH_SPINE_SQL = r"""
with span as (
  select area_id, date_trunc('month', min(incident_date)) as first_month, max(incident_date) as last_day
  from incident_reports where incident_date is not null group by area_id),
base as (
  select area_id, min(regexp_replace(url, '\d{4}-\d{2}$', '')) as base from weather_pages group by area_id),
months as (
  select area_id, base,
         strftime(unnest(generate_series(first_month::timestamp, last_day::timestamp, interval 1 month)), '%Y-%m') as month
  from span join base using (area_id)),
stored as (select area_id, month, count(*) as fetches from weather_pages group by all)
select m.area_id, m.month, m.base || m.month as url, coalesce(s.fetches, 0)::bigint as fetches
from months m left join stored s on s.area_id = m.area_id and s.month = m.month
"""

# The display preview of the incident log: the wanted columns it has, in title case.
PREVIEW_COLUMNS_SQL = """
select incident_datetime as "Incident Datetime", incident_category as "Incident Category",
       resolution as "Resolution", police_district as "Police District", area_id as "Area Id"
from incident_reports
"""
