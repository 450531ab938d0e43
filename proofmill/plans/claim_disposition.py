"""Recommend approval, denial, manual review or more materials for each claim, and replace the published table."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from proofmill.operators.claims import decisions, materials, packets
from proofmill.operators.inference import ASSESSMENT_TASK
from proofmill.operators.quality import require_no_violations, require_schema
from proofmill.plans.services import Services
from proofmill.scratch import materialize, scratch_scope
from proofmill.sources.database import Database
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import open_objects
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import CLAIMS

TABLE = "claim_disposition"


@dataclass(frozen=True)
class DispositionOptions:
    """Packet validation rules and decision rules for the claim disposition job."""

    packet: packets.PacketRules = packets.PacketRules()
    decision: decisions.DecisionRules = decisions.DecisionRules()


def run(
    spark: SparkSession,
    claims: Source,
    store: Source,
    output: str,
    services: Services,
    options: DispositionOptions = DispositionOptions(),
    database: Database | None = None,
    database_table: str = TABLE,
) -> Release:
    """Publish one `claim_disposition` row per claim. If `database` is given, also overwrite `database_table`.

    Only objects with valid locators are used, and the model is called only for complete, usable packets.
    """
    started_at = datetime.now(UTC)
    bucket = options.packet.bucket
    with scratch_scope(spark):
        snapshot = materialize(read_table(spark, claims, CLAIMS), "claims")
        valid_materials = materials.validate_locators(snapshot, bucket).filter(
            "locator_valid"
        )
        objects = open_objects(spark, store, valid_materials)
        ocr_lines = services.ocr_lines(
            objects, valid_materials.filter("kind = 'document'")
        )
        facts = materialize(
            packets.material_facts(
                snapshot, objects, ocr_lines, options.packet, services.decoder
            ),
            "packets",
        )

        requests = packets.build_photo_requests(facts)
        keyed_requests = requests.withColumnsRenamed(
            {"claim_id": "subject_id", "photo_sha256": "input_sha256"}
        )
        responses = decisions.bind_responses(
            requests,
            services.responses(ASSESSMENT_TASK, keyed_requests, objects, bucket),
        )
        signals = decisions.add_decision_signals(
            decisions.add_damage_facts(facts, responses, options.decision)
        )
        dispositions = materialize(
            decisions.decide_dispositions(signals, started_at), "dispositions"
        )

        require_schema(dispositions, decisions.DISPOSITION_SCHEMA, TABLE)
        report = require_no_violations(
            decisions.check_dispositions(dispositions, snapshot), "the dispositions"
        )
        release = new_release(spark, output).write(parquet={TABLE: dispositions})
        if database is not None:
            database.replace_rows(dispositions, database_table, "claim_id")
        return release.publish(
            TABLE,
            started_at=started_at,
            parameters=asdict(options),
            output_checks=report,
        )
