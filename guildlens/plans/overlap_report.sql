-- The overlap report as stored Spark SQL, with named parameters
-- :home_id, :excluded_id and :as_of. Voice rows are aggregated once per
-- (user, peer server) before they meet the pairs.
WITH season AS (
    SELECT * FROM server_full_info WHERE season = (SELECT max(season) FROM server_full_info)
),
home_day AS (
    SELECT max(to_date(datetime)) AS d FROM user_guild WHERE server_id = :home_id
),
s1 AS (
    SELECT DISTINCT to_date(u.datetime) AS day, u.user_id, u.user_role_name, u.joined_at
    FROM user_guild u JOIN home_day h ON to_date(u.datetime) = h.d
    WHERE u.server_id = :home_id AND u.user_id <> :excluded_id AND u.user_role_name <> ''
),
s2 AS (
    SELECT DISTINCT to_date(u.datetime) AS day, u.user_id, u.user_role_name, u.server_id,
           f.server_name, u.joined_at, f.language AS server_language, f.faction, f.clan_name
    FROM user_guild u JOIN season f ON u.server_id = f.server_id
    WHERE f.faction IS NOT NULL AND u.server_id <> :home_id AND u.user_id <> :excluded_id
      AND u.user_role_name <> ''
      AND to_date(u.datetime) = (SELECT max(to_date(datetime)) FROM user_guild)
),
pairs AS (
    SELECT DISTINCT s1.day, s1.user_id, s1.user_role_name AS server1_roles, s1.joined_at AS j1,
           s2.server_id AS server2_server_id, s2.user_role_name AS server2_roles,
           s2.server_name AS server2_name, s2.joined_at AS j2, s2.faction, s2.clan_name,
           s2.server_language
    FROM s1 JOIN s2 ON s1.day = s2.day AND s1.user_id = s2.user_id
),
keys AS (SELECT DISTINCT user_id, server2_server_id AS server_id, day FROM pairs),
marked AS (
    SELECT v.user_id, v.server_id, v.datetime, v.voice_name,
           v.datetime BETWEEN CAST(date_sub(:as_of, 7) AS TIMESTAMP) AND CAST(:as_of AS TIMESTAMP) AS w,
           to_date(v.datetime) = date_sub(k.day, 1) AS y
    FROM voice_users v JOIN keys k ON v.user_id = k.user_id AND v.server_id = k.server_id
),
pv AS (
    SELECT user_id, server_id, max(w) AS has_recent,
           sort_array(collect_set(CASE WHEN y THEN concat(date_format(datetime, 'yyyy-MM-dd HH:00:00'), ': ', voice_name) END)) AS hours,
           sort_array(collect_set(CASE WHEN w THEN concat(date_format(datetime, 'yyyy-MM-dd'), ': ', voice_name) END)) AS days,
           to_date(max(CASE WHEN w THEN datetime END)) AS last_voice
    FROM marked GROUP BY user_id, server_id
),
first_voice AS (
    SELECT server_id, to_date(min(datetime)) AS first_day FROM voice_users GROUP BY server_id
),
pair_users AS (SELECT DISTINCT user_id FROM pairs),
profile AS (
    SELECT user_id, user_name, avatar FROM (
        SELECT g.user_id, g.user_name, g.avatar,
               row_number() OVER (PARTITION BY g.user_id ORDER BY g.datetime DESC, g.server_id,
                                  g.user_name ASC NULLS LAST, g.avatar ASC NULLS LAST) AS n
        FROM user_guild g LEFT SEMI JOIN pair_users p ON g.user_id = p.user_id
    ) WHERE n = 1
),
names AS (
    SELECT g.user_id,
           CASE WHEN size(collect_set(g.user_display_name)) > 0
                THEN array_join(sort_array(collect_set(g.user_display_name)), ', ') END AS display_names
    FROM user_guild g LEFT SEMI JOIN pair_users p ON g.user_id = p.user_id
    GROUP BY g.user_id
),
kept AS (
    SELECT
        concat(coalesce(pr.user_name, ' '), '\n', coalesce(n.display_names, ' ')) AS user_name,
        p.day AS datetime_s2_role, p.server1_roles, p.server2_roles, p.server2_name,
        to_date(p.j1) AS server1_joined_at, to_date(p.j2) AS server2_joined_at,
        CASE WHEN size(pv.hours) > 0 THEN array_join(pv.hours, '\n') END AS voice_yesterday_hour_utc,
        CASE WHEN p.server2_roles <> ' ' AND size(pv.days) > 0 THEN array_join(pv.days, '\n') END AS voice_last_7_days_utc,
        p.faction, fv.first_day AS min_date_info_server2_at, p.clan_name, p.server_language,
        p.user_id, p.server2_server_id,
        CASE WHEN p.server2_roles <> ' ' THEN pv.last_voice END AS last_voice,
        pr.avatar
    FROM pairs p
    LEFT JOIN pv ON pv.user_id = p.user_id AND pv.server_id = p.server2_server_id
    LEFT JOIN first_voice fv ON fv.server_id = p.server2_server_id
    LEFT JOIN profile pr ON pr.user_id = p.user_id
    LEFT JOIN names n ON n.user_id = p.user_id
    WHERE p.server2_roles = ' ' OR pv.user_id IS NULL OR pv.has_recent
),
counted AS (
    SELECT k.*, count(k.server2_name) OVER (PARTITION BY k.server2_name) AS count_common_server FROM kept k
)
SELECT DISTINCT user_name, datetime_s2_role, server1_roles, server2_roles, server2_name,
       server1_joined_at, server2_joined_at, voice_yesterday_hour_utc, voice_last_7_days_utc, faction,
       min_date_info_server2_at, clan_name, server_language, user_id, server2_server_id, last_voice,
       count_common_server, avatar
FROM counted
ORDER BY count_common_server DESC NULLS LAST, server2_name ASC NULLS LAST,
         voice_yesterday_hour_utc ASC NULLS LAST, voice_last_7_days_utc ASC NULLS LAST,
         user_name ASC NULLS LAST, user_id, server2_server_id, datetime_s2_role NULLS LAST, server1_roles NULLS LAST, server2_roles NULLS LAST, server1_joined_at NULLS LAST, server2_joined_at NULLS LAST, faction NULLS LAST, min_date_info_server2_at NULLS LAST, clan_name NULLS LAST, server_language NULLS LAST, last_voice NULLS LAST, avatar NULLS LAST
